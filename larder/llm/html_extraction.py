"""Main text of web pages.

A page is read into a tree of elements. Gradient-boosted trees judge each
element by its shape: how dense its subtree is in text, links and punctuation,
what its tag and attributes say, how deep it lies and how it compares with its
siblings. Decoding then picks, over the whole tree at once, the elements with
the highest total score such that none is kept inside a rejected one.

The trees are fitted on pages of the same collection. Elements whose own
markup, or that of an element around them, says what they are serve as
examples, once with that markup and once without, so that shape alone is learnt too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.sampling import about
from larder.session import materialize

# The trees are fitted on the elements of about this many pages.
TRAINING_PAGES = 1_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Never shown as text.
HIDDEN = set("head title script style template noscript textarea select option datalist iframe object "
             "svg math canvas audio video".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br img".split())
# Elements that an opening tag of the same family closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "thead": {"tr"}, "tbody": {"thead", "tr"}, "tfoot": {"tbody", "tr"}}
# Closing one of these closes nothing outside it.
SCOPES = set("html body table ul ol dl article section main div td th".split())

ASIDE_TAGS = set("nav header footer aside form button menu dialog fieldset".split())
MAIN_TAGS = set("article main".split())
# Words in class, id and role attributes that mark an element as not part of the main text, or as part of it.
ASIDE_WORDS = set("ad ads advert adverts advertisement banner banners breadcrumb breadcrumbs comment comments "
                  "consent contentinfo cookie cookies disqus footer form gdpr header login masthead menu menubar "
                  "modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
                  "promoted related replies respond search share sharing sidebar signup social sponsor sponsored "
                  "subscribe toolbar widget".split())
MAIN_WORDS = set("article articlebody content entry main post story".split())

FEATURES = ("depth", "text", "words_per_element", "link_share", "sentence_marks", "page_share", "siblings",
            "alike_siblings", "place", "paragraph", "heading", "list_or_table", "own_mark", "around_mark")
_MARKS = slice(FEATURES.index("own_mark"), len(FEATURES))


def _mark(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """1 if markup calls an element main text, -1 if it calls it something else, 0 if it doesn't say."""
    words = {w for name, value in attrs if name in ("class", "id", "role") and value
             for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())}
    if tag in ASIDE_TAGS or words & ASIDE_WORDS:
        return -1
    return int(tag in MAIN_TAGS or bool(words & MAIN_WORDS))


class PageTree(HTMLParser):
    """Elements of a page in document order, and its visible text by element and block."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks = ["html"], [-1], [0]
        self.runs: list[tuple[int, int, str]] = []  # element, block, text
        self.open, self.block, self.hidden = [0], 0, 0
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section of a kind that is not known up to its first closing bracket, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def _close_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.hidden -= self.tags[element] in HIDDEN
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data("\n")
        if tag in VOID or tag == "html":
            self.block += tag == "hr"
            return
        if tag == "body":
            self._close_to(1)
        if tag not in INLINE:
            self.block += 1
            closes = CLOSES.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[depth]]
                if name in closes:
                    self._close_to(depth)
                elif name in SCOPES:
                    break
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.marks.append(_mark(tag, attrs))
        self.open.append(len(self.tags) - 1)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash of an element that can have content.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        self.block += tag not in INLINE
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name == tag:
                self._close_to(depth)
                return
            if tag in INLINE and name not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.runs.append((self.open[-1], self.block, data))

    def features(self) -> np.ndarray:
        """One line of ``FEATURES`` per element."""
        n = len(self.tags)
        parents = self.parents
        chars, links, stops, size, depth = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
        around, children, alike = [0] * n, [0] * n, {}
        place = [0] * n
        for element, _, text in self.runs:
            chars[element] += len(text) - text.count(" ")
            stops[element] += text.count(".") + text.count(",")
        for i in range(1, n):
            up = parents[i]
            depth[i] = depth[up] + 1
            around[i] = -1 if around[up] < 0 or self.marks[up] < 0 else self.marks[up] or around[up]
            place[i] = children[up]
            children[up] += 1
            key = up, self.tags[i]
            alike[key] = alike.get(key, 0) + 1
        for i in range(n - 1, 0, -1):
            up = parents[i]
            if self.tags[i] == "a":
                links[i] = chars[i]
            chars[up] += chars[i]
            links[up] += links[i]
            stops[up] += stops[i]
            size[up] += size[i]
        total = max(1, chars[0])
        return np.array([[
            depth[i], np.log1p(chars[i]), np.log1p(chars[i] / size[i]), links[i] / max(1, chars[i]),
            stops[i] / max(1, chars[i]), chars[i] / total, children[parents[i]] if i else 1,
            alike[parents[i], tag] / children[parents[i]] if i else 1, place[i] / children[parents[i]] if i else 0,
            tag == "p", tag[0] == "h" and tag[1:].isdigit(), tag in ("ul", "ol", "dl", "li", "table", "tr", "td"),
            self.marks[i], around[i]] for i, tag in enumerate(self.tags)], np.float64)

    def text(self, scores: np.ndarray) -> str:
        """Text of the kept elements, given each element's log odds of being main text."""
        n = len(self.tags)
        gain = scores.tolist()
        for i in range(n - 1, 0, -1):
            gain[self.parents[i]] += max(0.0, gain[i])
        kept = [True] * n
        for i in range(1, n):
            kept[i] = kept[self.parents[i]] and gain[i] > 0
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.runs:
            if kept[element]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(line for line in lines if line)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels = [], []
        for html in batch.column("html").to_pylist():
            lines = PageTree(html or "").features()
            own, around = lines[:, -2], lines[:, -1]
            mark = np.where(around < 0, -1, np.where(own != 0, own, around))
            known = mark != 0
            unmarked = lines[known]
            unmarked[:, _MARKS] = 0
            features += lines[known].tolist() + unmarked.tolist()
            labels += 2 * (mark[known] > 0).astype(float).tolist()
        yield pa.RecordBatch.from_pydict({"features": pa.array(features, pa.list_(pa.float64())),
                                          "label": pa.array(labels, pa.float64())})


class ElementModel:
    """Boosted trees as flat arrays, so that tasks can score elements without a session."""

    def __init__(self, trees: list[tuple[float, list[tuple[int, float, int, int, float]]]]) -> None:
        self.trees = [(weight, *map(np.array, zip(*nodes))) for weight, nodes in trees]

    @classmethod
    def fit(cls, pages: DataFrame) -> ElementModel:
        """Fit on about ``TRAINING_PAGES`` pages whose markup names some of its elements.

        Without examples of both kinds there are no trees, and markup alone decides.
        """
        examples = materialize(about(pages, "page_id", TRAINING_PAGES).select("html").mapInArrow(
            _examples, "features array<double>, label double"), "elements")
        if examples.select("label").distinct().count() < 2:
            return cls([])
        fitted = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(
            examples.select(array_to_vector("features").alias("features"), "label"))

        def flat(node, nodes: list) -> int:
            at = len(nodes)
            nodes.append(None)
            if node.subtreeDepth() == 0:
                nodes[at] = (0, 0.0, at, at, node.prediction())
            else:
                split = node.split()
                left, right = flat(node.leftChild(), nodes), flat(node.rightChild(), nodes)
                nodes[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
            return at

        trees = []
        for weight, tree in zip(fitted.treeWeights, fitted.trees):
            nodes: list = []
            flat(tree._java_obj.rootNode(), nodes)
            trees.append((weight, nodes))
        return cls(trees)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Log odds that each element is main text."""
        total = np.zeros(len(features)) if self.trees else features[:, _MARKS].sum(axis=1)
        rows = np.arange(len(features))
        for weight, feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(features), np.int64)
            while True:
                below = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
                if (below == at).all():
                    break
                at = below
            total += 2 * weight * value[at]
        return total


def extract_text(pages: DataFrame, model: ElementModel) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Blocks such as paragraphs, headings, list items and table cells come in
    page order with an empty line between them; white space inside a block
    becomes one space. Menus, headers, footers, sidebars, notices, adverts,
    forms, reader comments and anything not shown as text are left out. A null
    or empty page has empty text. Unclosed and misplaced tags are read as a browser would
    by and large. ``n_chars`` counts code points.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few pages at a time, so that their trees are scored together in bounded memory.
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                trees = [PageTree(html or "") for html in part.column("html").to_pylist()]
                scores = model.scores(np.concatenate([tree.features() for tree in trees]))
                ends = np.cumsum([len(tree.tags) for tree in trees])
                texts = [tree.text(own) for tree, own in zip(trees, np.split(scores, ends[:-1]))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
