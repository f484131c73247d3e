"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags.  A decision tree, trained on
the labelled blocks below, keeps or drops each block by its own word count and
link density, those of its neighbours, and the part of the page it stands in.
The trained tree becomes a column expression, so it runs inside Spark's own code.

A null, empty or text-free page gives an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from incimart.sources.tables import read_table

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_side")

# Labelled blocks: the features in the order above (word counts, shares of words
# inside links, 1 inside an article or main element, 1 inside a menu, header,
# footer, advert, form, comment or the like), then 1 for main text.
LABELLED_BLOCKS = (
    # articles: headings, long and short paragraphs, lists, a paragraph full of links
    (8, 0.0, 12, 0.2, 60, 0.0, 1, 0, 1), (60, 0.0, 8, 0.0, 45, 0.05, 1, 0, 1), (45, 0.05, 60, 0.0, 3, 0.0, 1, 0, 1),
    (3, 0.0, 45, 0.0, 120, 0.0, 1, 0, 1), (1, 0.0, 80, 0.0, 30, 0.0, 1, 0, 1), (120, 0.02, 3, 0.0, 10, 1.0, 1, 0, 1),
    (6, 0.5, 40, 0.1, 70, 0.0, 1, 0, 1), (5, 1.0, 30, 0.0, 25, 0.0, 1, 0, 1), (2, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (400, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (15, 0.0, 15, 0.0, 15, 0.0, 1, 0, 1), (30, 0.3, 90, 0.0, 12, 0.2, 1, 0, 1),
    (9, 0.0, 1, 1.0, 50, 0.0, 1, 0, 1), (2, 0.0, 2, 1.0, 3, 1.0, 1, 0, 1), (55, 0.0, 4, 1.0, 2, 1.0, 1, 0, 1), (4, 0.9, 6, 1.0, 5, 1.0, 1, 0, 1),
    # main text of pages without an article element
    (70, 0.0, 9, 0.0, 50, 0.0, 0, 0, 1), (50, 0.1, 70, 0.0, 40, 0.0, 0, 0, 1), (40, 0.0, 50, 0.1, 6, 0.8, 0, 0, 1),
    (130, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (25, 0.0, 60, 0.0, 80, 0.0, 0, 0, 1), (9, 0.0, 4, 1.0, 70, 0.0, 0, 0, 1),
    (12, 0.0, 60, 0.0, 45, 0.0, 0, 0, 1), (35, 0.05, 20, 0.0, 33, 0.0, 0, 0, 1),
    (3, 0.0, 60, 0.0, 80, 0.0, 0, 0, 1), (5, 0.0, 45, 0.0, 50, 0.05, 0, 0, 1), (2, 0.0, 90, 0.0, 35, 0.0, 0, 0, 1), (6, 0.0, 38, 0.1, 120, 0.0, 0, 0, 1),
    (42, 0.0, 1, 1.0, 1, 1.0, 0, 0, 1), (90, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1), (38, 0.1, 3, 1.0, 0, 0.0, 0, 0, 1), (200, 0.0, 5, 0.9, 4, 1.0, 0, 0, 1),
    # menus, link lists and short notes outside articles
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (2, 1.0, 3, 1.0, 4, 1.0, 0, 0, 0), (3, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0),
    (6, 0.9, 40, 0.0, 5, 1.0, 0, 0, 0), (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (12, 0.6, 8, 0.7, 6, 0.9, 0, 0, 0),
    (5, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0), (7, 0.0, 6, 0.5, 4, 0.0, 0, 0, 0), (25, 0.8, 10, 1.0, 9, 1.0, 0, 0, 0),
    (1, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0), (3, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0), (2, 0.0, 5, 0.0, 3, 0.0, 0, 0, 0),
    (1, 1.0, 0, 0.0, 40, 0.0, 0, 0, 0), (2, 1.0, 3, 1.0, 60, 0.0, 0, 0, 0), (4, 0.9, 70, 0.0, 55, 0.0, 0, 0, 0), (1, 1.0, 2, 1.0, 25, 0.0, 0, 0, 0),
    # adverts, footers, forms, notices and comments, whatever their length
    (8, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0), (60, 0.0, 5, 1.0, 8, 0.0, 0, 1, 0), (12, 0.2, 120, 0.0, 0, 0.0, 0, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (25, 0.1, 60, 0.0, 70, 0.0, 0, 1, 0), (90, 0.0, 30, 0.0, 45, 0.0, 0, 1, 0),
    (40, 0.0, 40, 0.0, 35, 0.0, 1, 1, 0), (6, 0.0, 80, 0.0, 60, 0.0, 1, 1, 0), (110, 0.0, 4, 0.0, 30, 0.0, 1, 1, 0),
    (3, 1.0, 50, 0.0, 50, 0.0, 1, 1, 0), (15, 0.4, 0, 0.0, 20, 0.0, 1, 1, 0), (200, 0.0, 90, 0.0, 0, 0.0, 0, 1, 0),
)

# Elements whose text is never shown as running text.
HIDDEN = frozenset("head script style noscript template svg annotation annotation-xml iframe object select option textarea button title".split())
# Elements that can stand in a head; any other one ends it, as its end tag may be left out.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
# Elements that hold text themselves.  Names such as share-price or search-algorithms tell of
# their subject, so only names made of side words alone mark them.
TEXT_TAGS = frozenset("p section li dt dd td th blockquote figure figcaption pre table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a new one of the same name ends.
SELF_ENDING = frozenset("p li dt dd tr td th".split())
SIDE_TAGS = frozenset("nav aside form menu dialog footer header".split())
# Words in class, id or role that mark what stands around an article.
SIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer form header login menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo "
    "promotion related reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget".split())
MAIN_WORDS = frozenset("article main".split())
# Side words for parts that often hold articles of their own.
REPLY_WORDS = frozenset("comment comments related replies reply respond".split())
# Beside a side word in one name, as in has-sidebar or comments-open, these tell of the page's state.
STATE_WORDS = frozenset("closed disabled enabled has no open with without".split())

_BLOCKS = ArrayType(_BLOCK := StructType().add("text", StringType()))
for _name in FEATURES:
    _BLOCK.add(_name, DoubleType())


def _name_words(tag: str, attrs, article: bool) -> tuple[set[str], set[str]]:
    """Words in class, id and role, and those of them that mark a side part."""
    names = [(key, {*"".join(c if c.isalpha() else " " for c in name).split()})
             for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()]
    marks = set()
    for key, words in names:
        side = words & SIDE_WORDS
        if words & STATE_WORDS or tag in HEADINGS or tag in TEXT_TAGS and side != words:
            continue
        # Ids of sections often come from their headings; only those of reader comments count.
        if tag != "section" or key != "id" or side <= REPLY_WORDS:
            # The header of an article holds its headline.
            marks |= side - {"header"} if article else side
    return set().union(*(words for _, words in names)), marks


class _Blocks(HTMLParser):
    """Collects (text, words, words in links, in article, side marks).

    A side mark is a list with one of the levels below.  Wrappers of a whole page
    are often named after the sidebar or menu in them, so an article that starts
    inside clears the marks that names gave; a main element clears all."""

    CLEARED, BY_NAME, FIRM = range(3)

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, bool, tuple[list[int], ...]]] = []
        self.open: list[tuple[str, bool, tuple[list[int], ...], bool]] = [("", False, (), False)]  # tag, article, side marks, hidden
        self.seen_article = False
        self.parts: list[str] = []
        self.links = self.link_words = 0
        self.formulas = 0  # A formula and all elements in it belong to the sentence around it.

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._close("head")
        if tag not in INLINE and not self.formulas:
            self.end_block()
        self.formulas += tag == "math"
        if tag in VOID:
            return
        if tag in SELF_ENDING:
            self._close(tag, within=("ul", "ol", "dl", "table", "tr", "div", "article", "section"))
        _, article, side, hidden = self.open[-1]
        names, side_names = _name_words(tag, attrs, article) if attrs else ((), ())
        is_article = tag in MAIN_WORDS or tag in ("div", "section") and any(k in ("id", "role") and v and v.lower() in MAIN_WORDS for k, v in attrs)
        inside = (is_article or bool(side_names)) and any(x[0] == "article" for x in self.open)
        if is_article and not inside:
            for mark in side:
                if tag == "main" or mark[0] == self.BY_NAME:
                    mark[0] = self.CLEARED
        # An article may have a header and a footer of its own.
        elif tag in SIDE_TAGS and tag != "form" and not (article and tag in ("header", "footer")):
            side += ([self.FIRM],)
        elif tag == "form" or side_names and tag not in ("html", "body"):
            side += ([self.FIRM if inside or self.seen_article and not REPLY_WORDS.isdisjoint(side_names) else self.BY_NAME],)
        self.seen_article |= is_article
        starts_article = is_article or tag not in INLINE and not MAIN_WORDS.isdisjoint(names)
        self.open.append((tag, article or starts_article, side, hidden or tag in HIDDEN))
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag == "math":
            self.formulas = 0
        elif tag not in INLINE and not self.formulas:
            self.end_block()
        self._close(tag)

    def _close(self, tag, within=()):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.links -= sum(x[0] == "a" for x in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth][0] in within:
                return

    def handle_data(self, data):
        if self.open[-1][0] == "head" and not data.isspace():
            self._close("head")
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.links:
                self.link_words += len(data.split())

    def end_block(self):
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                self.found.append((" ".join(words), len(words), min(self.link_words, len(words)), self.open[-1][1], self.open[-1][2]))
            self.parts, self.link_words = [], 0


def page_blocks(html: str | None) -> list[dict]:
    """The page's text blocks with their features."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    shape = [(0.0, 0.0), *((float(n), k / n) for _, n, k, _, _ in parser.found), (0.0, 0.0)]
    return [dict(zip(("text", *FEATURES), (text, *shape[i], *shape[i - 1], *shape[i + 1], float(article), float(any(m[0] for m in side)))))
            for i, (text, _, _, article, side) in enumerate(parser.found, 1)]


@F.arrow_udf(_BLOCKS)
def _find_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("text", pa.string()), *((name, pa.float64()) for name in FEATURES)]))
    for pages in batches:
        yield pa.chunked_array([pa.array([page_blocks(h) for h in pages.slice(a, 200).to_pylist()], kind)
                                for a in range(0, max(1, len(pages)), 200)]).combine_chunks()


def train_block_tree(spark: SparkSession, labelled=LABELLED_BLOCKS):
    """Fit the decision tree on labelled blocks."""
    rows = spark.createDataFrame([tuple(map(float, r)) for r in labelled], [*FEATURES, "label"])
    tree = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=2, seed=1)
    return tree.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))


def tree_condition(model, block: Column) -> Column:
    """The trained tree as a condition on a block's features."""
    def node(n) -> Column:
        if n.subtreeDepth() == 0:
            return F.lit(n.prediction() == 1.0)
        split = n.split()
        return (F.when(block[FEATURES[split.featureIndex()]] <= split.threshold(), node(n.leftChild()))
                .otherwise(node(n.rightChild())))

    return node(model._java_obj.rootNode())


def with_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page as column ``out``, which replaces a
    column of that name.  Blocks follow in page order, one space between them."""
    model = train_block_tree(pages.sparkSession)
    kept = F.filter(_find_blocks.asNondeterministic()(F.col(html)), lambda b: tree_condition(model, b))
    return pages.withColumn(out, F.array_join(F.transform(kept, lambda b: b["text"]), " "))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return (with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars")))
