"""The main text of web pages, by gradient-boosted trees over DOM nodes.

Every element and text block of a page is a node with features: text density of its subtree,
words in its attributes, depth, and how it compares with its siblings. Boosted trees estimate
whether a node holds main text. Decoding is hierarchical: the most likely choice of nodes in
which nothing is kept below a dropped node.

The trees learn from pages that name their article. Each such page is used as it is and
rearranged: its parts go under other names, and prose from other pages stands in for notices,
comments and adverts, inside the article and around it. So the trees learn to weigh names and
shape, not one layout.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm.dom import FURNITURE, MAIN, Node, node_features, parse_page
from tonearm.sources.tables import read_table

ARTICLE = re.compile(r"<(article|main)\b[^>]*>(.*?)</\1\s*>", re.S | re.I)
PIECES_PER_BATCH = 200
Tree = float | tuple  # a value, or (feature, threshold, tree up to it, tree above it)


def is_main(nodes: list[Node]) -> list[int]:
    """Whether each node holds text of a part marked as main text and not as anything else."""
    inside, holds = [0] * len(nodes), [0] * len(nodes)
    for i, node in enumerate(nodes):
        marked = re.search(r"data-main=(\d)", node.attributes)
        inside[i] = int(marked[1]) if marked else 1 if node.tag in ("article", "main") else inside[node.parent] if i else 0
    for i in range(len(nodes) - 1, -1, -1):
        holds[i] = holds[i] or int(bool(nodes[i].text) and inside[i])
        if i and holds[i]:
            holds[nodes[i].parent] = 1
    return holds


def plain_pages(count: int = 60) -> list[str]:
    """Simple marked pages of made-up sentences, to learn from where no page names its article."""
    subjects, verbs = ["The town", "A reader", "Her brother", "The old bridge", "Nobody", "This year"], ["waited", "changed", "was seen", "came back", "fell silent"]
    ends = ["in the rain", "after a long week", "as the paper said", "without a word, and stayed", "before the others did"]

    def sentence(i: int) -> str:
        return f"{subjects[i % 6]} {verbs[i % 5]} {ends[i // 2 % 5]}{'.!?'[i % 7 // 3]}"

    def page(i: int) -> str:
        body = "".join(f"<p>{' '.join(sentence(i * 7 + k * 3 + j) for j in range(1 + (i + k) % 4))}</p>" for k in range(1 + i % 8))
        menu = "".join(f'<li><a href="/{k}">{subjects[(i + k) % 6]}</a></li>' for k in range(6))
        return (f"<body><nav><ul>{menu}</ul></nav><div class='ad'>{sentence(i)}</div><article><h1>{sentence(i)[:-1]}</h1>{body}</article>"
                f"<footer>&copy; {subjects[i % 6]}</footer></body>")

    return [page(i) for i in range(count)]


def rearranged(html: str, others: list[str], rng: random.Random) -> str:
    """A page with the article of ``html`` under another name, among furniture with prose of ``others``."""
    article = ARTICLE.search(html)[2]
    around = ARTICLE.sub("", html)

    def furniture() -> str:
        prose = re.findall(r"<p>[^<]+", ARTICLE.search(rng.choice(others))[2]) or ["<p>More"]
        body = "".join(rng.choices(prose, k=rng.randint(1, 4)))
        if rng.random() < 0.3:
            body = "<ul>" + "".join(f'<li><a href="/">{p[3:40]}</a>' for p in rng.choices(prose, k=5)) + "</ul>"
        tag = rng.choice(["div", "section", "aside", "form", "div", "ul"])
        also = rng.choice(["x1", "x2", rng.choice(sorted(MAIN))])
        return f'<{tag} data-main=0 class="{rng.choice(sorted(FURNITURE))}-{also}">{body}</{tag}>'

    if rng.random() < 0.3:  # an article's own header holds its title, which belongs to the text
        article = re.sub(r"<h1\b.*?</h1\s*>", lambda title: f"<header>{title[0]}</header>", article, count=1, flags=re.S | re.I)
    cut = [m.start() for m in re.finditer("<p>", article)] or [0]
    at = rng.choice(cut)
    named = f'class="{rng.choice(sorted(MAIN))} {rng.choice(sorted(FURNITURE))}-{rng.randint(1, 9)}"'
    name = rng.choice(['article', f'div id="{rng.choice(sorted(MAIN))}"', 'div', 'main', 'section', f'article {named}', f'article {named}'])
    inner = article[:at] + (furniture() if rng.random() < 0.6 else "") + article[at:] + (furniture() if rng.random() < 0.5 else "")
    middle = f"<{name} data-main=1>{inner}</{name.split()[0]}>"
    parts = [around] * (rng.random() < 0.7) + [furniture() for _ in range(rng.randint(0, 2))]
    parts.insert(rng.randint(0, len(parts)), middle)
    return "<body>" + (f"<div class=wrapper>{''.join(parts)}</div>" if rng.random() < 0.5 else "".join(parts)) + "</body>"


def plain_trees(model: GBTClassificationModel) -> list[tuple[float, Tree]]:
    """The fitted trees and their weights as plain values, to be used inside tasks."""

    def read(lines: Iterator[str]) -> Tree:
        line = next(lines)
        if "Predict" in line:
            return float(line.split(":")[1])
        feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        low = read(lines)
        next(lines)  # the other side's condition
        return int(feature), float(threshold), low, read(lines)

    return [(weight, read(iter(tree.toDebugString.strip().splitlines()[1:])))
            for weight, tree in zip(model.treeWeights, model.trees, strict=True)]


def margins(trees: list[tuple[float, Tree]], rows: np.ndarray) -> np.ndarray:
    """Log-odds of main text for each row of features."""

    def value(tree: Tree, at: np.ndarray, out: np.ndarray) -> None:
        if isinstance(tree, float):
            out[at] = tree
            return
        feature, threshold, low, high = tree
        below = rows[at, feature] <= threshold
        value(low, at[below], out)
        value(high, at[~below], out)

    total, one = np.zeros(len(rows)), np.zeros(len(rows))
    for weight, tree in trees:
        value(tree, np.arange(len(rows)), one)
        total += weight * one
    return 2 * total


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The most likely nodes to keep such that a kept node's parent is kept; the page itself is."""
    keep, drop = np.log(1 / (1 + np.exp(-odds))), np.log(1 / (1 + np.exp(odds)))
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and keep[i] >= drop[i]
    return kept


def fit_main_text(pages: DataFrame, most_pages: int = 400, seed: int = 42) -> list[tuple[float, Tree]]:
    """Learn from at most ``most_pages`` pages that have an article or main element.

    Where the table has none, a few plain pages made up here stand in for them.
    """
    order = F.xxhash64(F.lit(seed), "html")
    named = pages.where(F.col("html").rlike(r"(?is)<(article|main)\b.*</(article|main)\s*>")).select("html", order.alias("order"))
    # the last place is found first, so that only the chosen pages leave the executors
    last = named.select("order").distinct().orderBy("order").limit(most_pages).agg(F.max("order")).first()[0]
    chosen = named.where(F.col("order") <= last).dropDuplicates(["order"]) if last is not None else named.limit(0)
    found = [r.html for r in chosen.orderBy("order").collect() if ARTICLE.search(r.html)] or plain_pages()
    rng, rows = random.Random(seed), []
    for html in found:
        for page in (html, rearranged(html, found, rng), rearranged(html, found, rng), rearranged(html, found, rng)):
            nodes = parse_page(page)
            rows += [(float(y), Vectors.dense(x)) for y, x in zip(is_main(nodes), node_features(nodes), strict=True)]
    sample = pages.sparkSession.createDataFrame(rows, ["label", "features"]).repartition(4).cache()
    try:
        return plain_trees(GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=seed).fit(sample))
    finally:
        sample.unpersist()


def main_texts(pages: DataFrame, trees: list[tuple[float, Tree]]) -> DataFrame:
    """``page_id, url, text`` of each row: white space inside a block becomes one space, blocks
    stand on lines of their own. A null or empty page has an empty text; other columns are ignored."""

    def extract(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, PIECES_PER_BATCH):
                part = batch.slice(at, PIECES_PER_BATCH)
                parsed = [parse_page(html) for html in part.column("html").to_pylist()]
                odds = margins(trees, np.array([row for nodes in parsed for row in node_features(nodes)]))
                texts, first = [], 0
                for nodes in parsed:
                    kept = decode(nodes, odds[first:first + len(nodes)])
                    first += len(nodes)
                    texts.append("\n".join(n.text for n, k in zip(nodes, kept, strict=True) if k and n.text))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    return main_texts(pages, fit_main_text(pages)).withColumn("n_chars", F.length("text").cast("long"))
