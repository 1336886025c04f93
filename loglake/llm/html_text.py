"""The main text of web pages.

A page is cut into flat text blocks.  Each block is described by its number
of words and the share of them in links, by the same of the blocks before and
after it, and by what the page says about the elements around it.  A decision
tree, trained on the small table below, tells article text from the rest.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "inside", "outside"]

#: Blocks of typical pages: the features in order, then 1 for article text.  ``inside`` means an
#: article or main element, ``outside`` a menu, advert, notice, form, comment or the like.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 0 1 0
1 1.0 1 1.0 2 1.0 0 1 0
2 1.0 1 1.0 9 0.0 0 1 0
12 0.0 1 1.0 8 0.0 0 1 0
30 0.0 2 1.0 7 0.0 0 1 0
60 0.1 40 0.0 20 0.0 0 1 0
25 0.0 90 0.0 14 0.2 1 1 0
45 0.0 14 0.2 30 0.0 1 1 0
4 0.0 45 0.0 3 1.0 1 1 0
8 0.0 12 0.0 60 0.0 1 0 1
7 0.0 1 1.0 1 0.0 1 0 1
1 0.0 7 0.0 80 0.0 1 0 1
2 0.0 40 0.0 3 0.0 1 0 1
90 0.0 8 0.0 70 0.0 1 0 1
70 0.1 90 0.0 2 0.0 1 0 1
3 0.0 70 0.0 10 0.1 1 0 1
20 0.6 55 0.0 40 0.0 1 0 1
4 1.0 60 0.0 50 0.0 1 0 1
1 0.0 0 0.0 0 0.0 1 0 1
2 0.0 2 0.0 35 0.0 1 0 1
3 0.0 3 0.0 2 0.0 1 0 1
2 0.0 5 0.0 4 0.2 1 0 1
3 0.0 2 1.0 3 0.0 1 0 1
1 0.0 1 0.0 1 0.0 1 0 1
2 0.2 30 0.3 2 0.3 1 0 1
16 0.3 3 0.2 18 0.4 1 0 1
3 0.0 9 0.0 5 1.0 1 0 1
10 0.1 35 0.0 0 0.0 0 1 0
6 0.0 3 0.0 4 0.0 0 1 0
1 1.0 1 1.0 1 1.0 0 0 0
2 1.0 2 1.0 3 1.0 0 0 0
3 1.0 5 0.9 6 0.8 0 0 0
8 0.9 6 1.0 7 1.0 0 0 0
15 0.8 8 0.9 12 0.9 0 0 0
5 0.0 2 1.0 3 1.0 0 0 0
4 0.0 3 0.0 2 1.0 0 0 0
9 0.2 60 0.0 3 1.0 0 0 0
3 0.0 2 0.0 4 0.0 0 0 0
7 0.0 2 1.0 55 0.0 0 0 1
50 0.0 7 0.0 65 0.1 0 0 1
65 0.1 50 0.0 12 0.0 0 0 1
12 0.0 65 0.1 45 0.0 0 0 1
45 0.0 12 0.0 4 1.0 0 0 1
35 0.2 1 1.0 2 1.0 0 0 1
28 0.0 3 0.0 30 0.0 0 0 1
6 0.0 45 0.0 60 0.0 0 0 1
"""

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|svg|math|iframe|object|select|textarea|button|title"

#: Elements that run within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())

#: Elements that hold blocks and may say what these are.
CONTAINERS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header main menu nav ol section table td ul".split())

ARTICLE = frozenset("article main".split())
BESIDES = frozenset("aside dialog footer form menu nav".split())

#: Words in classes, ids and roles of what stands beside an article.
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination "
    "popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())

#: Those of them whose elements hold articles of their own: comments and teasers.
OTHER_ARTICLES = frozenset("comment comments disqus recommended related replies respond".split())

#: Words that name a part or place.  Joined to the words above they name the same thing (``comment-list``), while
#: others (``has-sidebar``, ``comments-open``) say something about the element around it.
PART_WORDS = frozenset(
    "area article bar block body bottom box button buttons container entry form google group head header heading holder icons inner "
    "item items js links list main message module outer overlay page panel post posts primary secondary section site slot text "
    "thread title top unit wp wrap wrapper".split())

#: Tags and what is never text.  Quotes enclose a value only right after its equals sign.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

Tree = tuple | float


def beside_words(attributes: str) -> set[str]:
    """Words of :data:`BESIDE_WORDS` in those classes, ids and roles that name such an element."""
    found = set()
    for names in NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
            if words <= BESIDE_WORDS | PART_WORDS:
                found |= words & BESIDE_WORDS
    return found


def text_blocks(page: str, unmarked: frozenset[int] = frozenset()) -> list[tuple[str, int, float, bool, bool]]:
    """The blocks of a page in order: text, words, share of words in links, inside an article, beside one.

    Names of the elements that start at ``unmarked`` don't count.  These are
    found here: if names put every article of a page, or its main element,
    beside the article, those around the first one are wrong.
    """
    blocks: list[tuple[str, int, float, bool, bool]] = []
    # Open elements: name, inside an article, surely beside one, starts of elements whose names say so.
    around: list[tuple[str, bool, bool, tuple[int, ...]]] = [("", False, False, ())]
    marks: dict[str, list[tuple[int, ...]]] = {"main": [], "article": []}
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            _, inside, outside, named = around[-1]
            blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), inside, outside or bool(named)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.split()) if in_link else 0

    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if not name or name in INLINE:
            continue
        close()
        if name not in CONTAINERS:
            continue
        if tag[2]:
            # An end tag closes its element and all that were left open in it.
            opened = max((i for i, (other, *_) in enumerate(around) if other == name), default=0)
            del around[opened or len(around) :]
            in_link = False
            continue
        _, inside, outside, named = around[-1]
        outside = outside or name in BESIDES or name == "header" and not inside
        # Names say nothing about a main element or an article, unless it stands in another article.
        if name not in ("body", "main") and (name != "article" or any(other == name for other, *_ in around)):
            words = beside_words(tag[4])
            outside = outside or not words.isdisjoint(OTHER_ARTICLES)
            if words and tag.start() not in unmarked:
                named = (*named, tag.start())
        if name in ARTICLE and not outside:
            marks[name].append(named)
        around.append((name, inside or name in ARTICLE, outside, named))
    if not page.startswith("<", at):  # a tag that the page's end cuts off is no text
        add(page[at:])
    close()
    for found in marks.values():
        if found and all(found):
            return text_blocks(page, unmarked.union(found[0]))
    return blocks


def train_tree(spark: SparkSession, labelled: str = LABELLED_BLOCKS) -> Tree:
    """A decision tree over :data:`FEATURES` as nested (feature, threshold, at most, above); leaves are 0 or 1."""
    rows = [[float(x) for x in line.split()] for line in labelled.split("\n") if line.strip()]
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.createDataFrame(rows, [*FEATURES, "label"]))
    model = DecisionTreeClassifier(maxDepth=5, maxBins=64, seed=1).fit(table.coalesce(1))

    def rules(node) -> Tree:
        if node.numDescendants() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), rules(node.leftChild()), rules(node.rightChild())

    return rules(model._call_java("rootNode"))


def main_text(page: str, tree: Tree) -> str:
    """The blocks that the tree takes for article text, joined by spaces."""
    blocks = text_blocks(page)
    sizes = [(0, 0.0), *((words, links) for _, words, links, _, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, words, links, inside, outside) in enumerate(blocks):
        features = words, links, *sizes[i], *sizes[i + 2], inside, outside
        node = tree
        while isinstance(node, tuple):
            feature, threshold, low, high = node
            node = low if features[feature] <= threshold else high
        if node:
            kept.append(text)
    return " ".join(kept)


def extracted(page: Column, tree: Tree) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", tree) for p in pages], pa.string())

    return extract(page)


def extract_text(pages: DataFrame, tree: Tree, page: str = "html") -> DataFrame:
    """Add ``text`` and its length ``n_chars``, replacing columns of these names.

    A null or empty page, or one without article text, gives an empty text.
    Other columns and repeated rows pass through.
    """
    return pages.withColumn("text", extracted(F.col(page).cast("string"), tree)).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train_tree(spark)).select("page_id", "url", "text", "n_chars")
