"""Main text of web pages by wrapper induction.

Pages of one host come from the same template.  Their element trees are
aligned by simple tree matching: nodes whose text stays the same from page to
page are template, nodes whose text varies are slots.  The main text is what
the slots hold, without those that are navigation, adverts and the like by
their element or class.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.batches import parts
from fraudflow.llm.urls import host_of

# A slot is template if this share of the compared pages has the same text there.
SAME_SHARE = 0.9
LEAST_PAGES = 5
# In lists of siblings, how far from its own place a block may find its partner.
BAND = 10
# Pages of one host that a task gets together, and how many hosts may be split for that.
TOGETHER = 1_000
MOST_SPLIT = 2_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?][^>]*>|<[/a-z!][^<>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Elements that end the text before them; others are part of the line.
BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th"
    " caption blockquote pre figure figcaption header footer nav aside form fieldset address details summary dialog"
    " menu hr center".split()
)
# Elements that never hold main text.
ASIDE = frozenset("head nav header footer aside form dialog menu".split())
# Elements that hold the page or its main text, whatever their class says.
WHOLE = frozenset("html body main article".split())
# Parts of a name that tell what a block has or lacks, not what it is: "has-sidebar", "no-comments".
MODIFIERS = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*", re.IGNORECASE)
# Words in a class, id or role that say the same as the elements in ASIDE.
ASIDE_NAMES = re.compile(
    r"(?<![^\s_-])(nav|navbar|navigation|menu|breadcrumbs?|header|footer|side-?bar|aside|complementary|cookies?|consent"
    r"|notice|notification|alert|banner|ads?|advert\w*|sponsor\w*|promo\w*|social|share|sharing|related|recommended"
    r"|comments?|replies|disqus|newsletter|subscribe|subscription|popup|modal|login|search|pagination)(?![^\s_-])",
    re.IGNORECASE,
)


class Node:
    """A block element: its label, whether it is aside, and if only by name, its text blocks and its children."""

    __slots__ = ("label", "path", "aside", "by_name", "children", "text")

    def __init__(self, label: str, aside: bool, by_name: bool = False, parent: str = ""):
        self.label, self.aside, self.by_name = label, aside or by_name, by_name and not aside
        # A digest of all labels from the root on, which names the slot in every page of the host.
        self.path = hashlib.blake2b(f"{parent}/{label}".encode(), digest_size=8).hexdigest()
        self.children, self.text = [], []


def named_aside(tag: str, names: str, central: bool) -> bool:
    """Whether a block's class, id or role says that it is aside.

    ``central`` blocks are inside an article or main element, where a header holds the headline.
    """
    if not names or tag in WHOLE:
        return False
    return any(not central or word.lower() != "header" for word in ASIDE_NAMES.findall(MODIFIERS.sub("", names)))


def keep(nodes: Iterable[Node]) -> None:
    """Takes back that these blocks are aside, where only their name says so."""
    for node in nodes:
        if node.by_name:
            node.aside = node.by_name = False


def keep_layout(blocks: list[tuple[tuple[Node, ...], str]]) -> None:
    """Where asides leave nothing of a page, keeps blocks that are aside by name and hold both asides and other text.

    Such a block is the layout around the page, as in ``<div class="sidebar-right">``.
    """
    asides = [[node for node in around if node.aside] for around, _ in blocks]
    if all(asides):
        holders = {id(own[0]) for own in asides if len(own) > 1}
        keep([own[0] for own in asides if len(own) == 1 and id(own[0]) in holders])


def parse(page: str) -> tuple[Node, list[tuple[tuple[Node, ...], str]]]:
    """The tree of block elements and the page's texts in order, each with the nodes around it.

    Unclosed and wrongly nested elements are closed where a browser would.
    """
    root = Node("", False)
    stack, blocks, pending = [root], [], []
    headline = False

    def flush() -> None:
        if pending:
            text = " ".join(html.unescape("".join(pending)).split())
            pending.clear()
            if text:
                stack[-1].text.append(text)
                blocks.append((tuple(stack), text))

    at = 0
    for found in MARKUP.finditer(page):
        pending.append(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            pending.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if found[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].label.partition(".")[0] == tag:
                    del stack[i:]
                    break
            continue
        open_tag = stack[-1].label.partition(".")[0]
        if open_tag == "p" or open_tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th") or open_tag == "head" != tag:
            stack.pop()
        names = " ".join(name.strip("\"'") for name in NAMES.findall(found[4] or ""))
        central = any(n.label.partition(".")[0] in ("article", "main") for n in stack)
        node = Node(f"{tag}.{names}" if names else tag, tag in ASIDE and not (tag == "header" and central),
                    named_aside(tag, names, central), stack[-1].path)
        if tag == "main" or tag == "h1" and central and not headline:
            keep([*stack, node])  # what is around the main text or its headline is not aside
        headline |= tag == "h1"
        stack[-1].children.append(node)
        if tag != "hr":
            stack.append(node)
    pending.append(page[at:])
    flush()
    keep_layout(blocks)
    return root, blocks


class Slot:
    """A node to align: without asides below it, and with neighbouring leaves of one label as a single one."""

    __slots__ = ("label", "path", "text", "children", "size", "same")

    def __init__(self, node: Node, children: list[Slot]):
        self.label, self.path, self.text, self.children = node.label, node.path, "\n".join(node.text), []
        for child in children:
            last = self.children[-1] if self.children else None
            if last and not child.children and not last.children and last.label == child.label:
                last.text += "\n" + child.text
                last.same = hash((last.label, last.text))
            else:
                self.children.append(child)
        self.size = 1 + sum(child.size for child in self.children)
        # Equal for subtrees with the same labels and texts.
        self.same = hash((self.label, self.text, *(child.same for child in self.children)))


def folded(root: Node) -> Slot:
    """The tree of a page as slots, built from the leaves up, so that any depth of nesting works."""
    order, built = [root], {}
    for node in order:
        order.extend(child for child in node.children if not child.aside)
    for node in reversed(order):
        built[id(node)] = Slot(node, [built.pop(id(child)) for child in node.children if not child.aside])
    return built[id(root)]


def _candidates(one: Slot, other: Slot) -> tuple[list[tuple[Slot, Slot]], list[list[tuple[int, Slot, Slot]]]]:
    """Children of two slots that may pair up: equal ones at both ends, and by row those between them.

    In long lists a child is compared with those about as far down the other list.
    """
    a, b, ends = one.children, other.children, []
    start, last = 0, min(len(a), len(b))
    while start < last and a[start].same == b[start].same:
        ends.append((a[start], b[start]))
        start += 1
    end = 0
    while end < last - start and a[-1 - end].same == b[-1 - end].same:
        ends.append((a[-1 - end], b[-1 - end]))
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    rows = []
    for i, x in enumerate(a):
        near = i * len(b) // len(a)
        band = range(max(near - BAND, 0), min(near + BAND + 1, len(b)))
        rows.append([(j, x, b[j]) for j in band if x.label == b[j].label])
    return ends, rows


def match(one: Slot, other: Slot) -> Iterator[tuple[str, str, str]]:
    """Simple tree matching: the most nodes that pair up in order under equal parents.

    Returns (path, text, other text) of every pair.  Equal subtrees pair up as
    they are.  Pairs wait on a list until the pairs below them are scored.
    """
    scored: dict[tuple[int, int], tuple[int, list[tuple[Slot, Slot]]]] = {}
    waiting = [(one, other, None)] if one.label == other.label else []
    while waiting:
        a, b, found = waiting.pop()
        if (id(a), id(b)) in scored:
            continue
        if a.same == b.same:
            scored[id(a), id(b)] = a.size, list(zip(a.children, b.children))
            continue
        if found is None:
            found = _candidates(a, b)
            waiting.append((a, b, found))
            waiting.extend((x, y, None) for row in found[1] for _, x, y in row)
            continue
        ends, rows = found
        # Best score with the other list up to each place, and the last pair of its chain.
        width = 1 + max((j for row in rows for j, *_ in row), default=-1)
        best: list[tuple[int, tuple | None]] = [(0, None)] * (width + 1)
        for row in rows:
            new = list(best)
            for j, x, y in row:
                score = best[j][0] + scored[id(x), id(y)][0]
                if score > new[j + 1][0]:
                    new[j + 1] = score, (x, y, best[j][1])
            for j in range(width):
                if new[j][0] > new[j + 1][0]:
                    new[j + 1] = new[j]
            best = new
        score, chain = best[-1]
        pairs = list(ends)
        while chain:
            x, y, chain = chain
            pairs.append((x, y))
        scored[id(a), id(b)] = 1 + score + sum(x.size for x, _ in ends), pairs
    paired = [(one, other)] if one.label == other.label else []
    for a, b in paired:
        yield a.path, a.text, b.text
        paired.extend(zip(a.children, b.children) if a.same == b.same else scored[id(a), id(b)][1])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and slot: neighbouring pages compared, and those with the same text there.

    Rows come with the pages of a share one after the other.  Pages with no text but asides are passed over.
    """
    before, share_before = None, None
    for batch in parts(batches):
        counts: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
        for host, share, page in zip(*(batch.column(name).to_pylist() for name in ("host", "share", "html"))):
            root, blocks = parse(page or "")
            if all(any(node.aside for node in around) for around, _ in blocks):
                continue
            tree = folded(root)
            known = before if share_before == (host, share) else None
            before, share_before = tree, (host, share)
            if known is None or known.same == tree.same:
                continue  # copies of one page do not tell template from content
            for path, a, b in match(known, tree):
                if a or b:
                    counts[host, path][0] += 1
                    counts[host, path][1] += a == b
        rows = [(*key, *value) for key, value in counts.items()]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.record_batch(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["host", "slot", "pages", "same"]
        )


def induce_wrappers(dealt: DataFrame) -> DataFrame:
    """(host, template): the slots of each host that hold the same text on nearly every page.

    ``dealt`` has every page with its host and share, each share in one
    partition.  In order of a hash, every page of a share is aligned with the
    one before it, so no single odd page decides, and the counts of all shares
    are added up.
    """
    return (
        dealt.sortWithinPartitions("host", "share", F.xxhash64("html"))
        .mapInArrow(_aligned, "host string, slot string, pages long, same long")
        .groupBy("host", "slot")
        .agg(F.sum("pages").alias("pages"), F.sum("same").alias("same"))
        .where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= SAME_SHARE * F.col("pages")))
        .groupBy("host")
        .agg(F.collect_set("slot").alias("template"))
    )


def main_text(page: str, template: frozenset[str] = frozenset()) -> str:
    """Text of a page's content slots, one line per block.

    Where the page has an ``article`` or ``main`` element with text, only that counts.
    """
    kept, central = [], []
    for around, text in parse(page)[1]:
        if any(node.aside for node in around):
            continue
        inside = any(node.label.partition(".")[0] in ("article", "main") for node in around)
        # An article may repeat a headline of earlier ones; what it holds is not template.
        if not inside and around[-1].path in template:
            continue
        kept.append(text)
        central.append(inside)
    return "\n".join(text for text, inside in zip(kept, central) if inside or not any(central))


def split_hosts(hosted: DataFrame) -> DataFrame:
    """(host, shares): into how many shares the pages of each very large host are dealt.

    A host in it has more than one in ``MOST_SPLIT`` of all pages, so there
    are fewer rows than that, whatever the input.
    """
    least = max(TOGETHER, hosted.count() // MOST_SPLIT)
    return (
        hosted.groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > least)
        .select("host", F.ceil(F.col("n") / TOGETHER).alias("shares"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page from its whole HTML.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Null HTML, and a page without main text, give an empty string.
    Pages with a null URL are taken as one host.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = [
                main_text(page or "", frozenset(template or ()))
                for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            ]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    split = F.broadcast(split_hosts(hosted))
    shares = F.coalesce("shares", F.lit(1).cast("long"))
    # Both uses below read all of these columns, so that Spark shuffles the pages only once.
    dealt = (
        hosted.join(split, "host", "left")
        .select("page_id", "url", "html", "host", F.pmod(F.xxhash64("page_id", "url"), shares).alias("share"))
        .repartition("host", "share")
    )
    wrappers = induce_wrappers(dealt).join(split, "host", "left")
    copies = wrappers.select("host", "template", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("share"))
    return (
        dealt.join(copies, ["host", "share"], "left")
        .select(F.col("page_id").cast("long"), "url", "html", "template")
        .mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
    )
