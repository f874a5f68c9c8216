"""Main text of web pages, and the wrapper that the pages of a host share.

A wrapper is a union-free regular expression over the elements of a host's
pages. It starts as one page and is aligned with the next: elements that only
one side has become optional, an element that comes again becomes repeated,
and siblings that alternate become a repeated group of optional elements. Where
pages hold text, the wrapper has a slot. Alignment ends with the same wrapper
whatever is merged first, so each task folds the pages it reads and only the
small partial wrappers are brought together, also for a host with a third of
all pages.

Main text needs no wrapper. It is chosen by template: the pages of a host that fill the same slots.
Slots in menus, footers and the like are left out, and an article or main element
is taken whole. Where a template has neither, slots of links and slots with the same text
on every page of the host are left out too, and what remains is weighed by the
text that the host's pages put there. A template without any slot left is judged by
its own pages alone, so rare templates keep their text on hosts of any size.
Spark counts slots by host and path, and a page meets only the slots it fills,
so names made for a single page, such as a heading's id, cost no more than
that page. Slots that differ in such names alone are compared as one when text that
every page repeats is looked for.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch.llm.markup import ASIDE_TAGS, Block, is_aside, read_blocks
from storewatch.llm.stored import stored

#: Pages that must agree on a slot's text before it counts as part of the template.
LEAST_PAGES = 5
#: Share of link text, and of a host's text, that decide where no element names the article.
MOST_LINKS = 0.5
MAIN_SHARE = 0.6
_MAIN = ("article", "main")


class Element:
    """One element of a wrapper: how often it stands, its slot statistics, its children in order."""

    __slots__ = ("optional", "repeated", "group", "children", "pages", "chars", "links", "low", "high")

    def __init__(self):
        self.optional = self.repeated = self.group = False
        self.children: dict[str, Element] = {}
        self.pages = self.chars = self.links = 0
        self.low, self.high = 2**32, -1

    @classmethod
    def of(cls, blocks: list[Block]) -> "Element":
        """The wrapper of a single page."""
        root = cls()
        last: tuple[str, ...] = ()
        for block in blocks:
            element, same = root, True
            for depth, name in enumerate(block.path):
                same = same and depth < len(last) and last[depth] == name
                if name not in element.children:
                    element.children[name] = cls()
                elif not same:
                    element.children[name].repeated = True
                    element.group |= name != next(reversed(element.children))
                element = element.children[name]
            last = block.path[:-1]  # the next block opens its innermost element anew
            code = crc32(block.text.encode())
            element.pages = 1
            element.chars += len(block.text)
            element.links += block.link_chars
            element.low, element.high = min(element.low, code), max(element.high, code)
        return root

    def align(self, other: "Element") -> None:
        """Widen this wrapper until it also covers what `other` covers."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.group |= other.group
        self.pages += other.pages
        self.chars += other.chars
        self.links += other.links
        self.low, self.high = min(self.low, other.low), max(self.high, other.high)
        shared = [name for name in self.children if name in other.children]
        if shared != [name for name in other.children if name in self.children]:
            self.group = True  # the order differs, so the siblings alternate
        for name in self.children.keys() - other.children.keys():
            self.children[name].optional = True
        merged: dict[str, Element] = {}
        theirs = iter(other.children.items())
        waiting = next(theirs, None)
        for name, child in self.children.items():
            if name in other.children:
                while waiting and waiting[0] not in self.children:
                    waiting[1].optional = True
                    merged[waiting[0]] = waiting[1]
                    waiting = next(theirs, None)
                if waiting:
                    waiting = next(theirs, None)
                child.align(other.children[name])
            merged[name] = child
        while waiting:
            if waiting[0] not in merged:
                waiting[1].optional = True
                merged[waiting[0]] = waiting[1]
            waiting = next(theirs, None)
        self.children = merged

    def dump(self) -> list:
        return [self.optional, self.repeated, self.group, self.pages, self.chars, self.links, self.low,
                self.high, {name: child.dump() for name, child in self.children.items()}]

    @classmethod
    def load(cls, data: list) -> "Element":
        out = cls()
        (out.optional, out.repeated, out.group, out.pages, out.chars, out.links, out.low, out.high,
         children) = data
        out.children = {name: cls.load(child) for name, child in children.items()}
        return out

    def expression(self) -> str:
        """The wrapper as a regular expression; `#` stands for a text slot."""
        inner = " ".join(f"<{name}>{child.expression()}</>" + {
            (False, False): "", (True, False): "?", (False, True): "+", (True, True): "*",
        }[child.optional, child.repeated] for name, child in self.children.items())
        return ("#" if self.pages else "") + (f"({inner})+" if self.group else inner)

    def slots(self, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], "Element"]]:
        if self.pages:
            yield path, self
        for name, child in self.children.items():
            yield from child.slots((*path, name))


Path = tuple[str, ...]


def _tag(name: str) -> str:
    return name.partition(".")[0]


def _text_paths(chars: dict[Path, int]) -> list[Path]:
    """Paths outside menus, footers and the like.

    A box around the main element, or around the article with the most text, is
    layout, whatever words its names hold.
    """
    held: dict[str, dict[Path, int]] = {tag: defaultdict(int) for tag in _MAIN}
    for path, size in chars.items():
        tags = [_tag(name) for name in path]
        for tag in _MAIN:
            if tag in tags and ASIDE_TAGS.isdisjoint(tags[:tags.index(tag)]):
                held[tag][path[:tags.index(tag)]] += size
    around = held["main"] or held["article"]
    layout = max(around, key=around.get, default=())
    return [path for path in chars if not any(
        is_aside(name) and (_tag(name) in ASIDE_TAGS or path[:i + 1] != layout[:i + 1])
        for i, name in enumerate(path))]


def _region(weights: dict[Path, float]) -> set[Path]:
    """Paths in the innermost element that holds most of the text."""
    region: Path = ()
    while True:
        inside = {path: weight for path, weight in weights.items() if path[:len(region)] == region}
        held: dict[str, float] = defaultdict(float)
        for path, weight in inside.items():
            if len(path) > len(region) + 1:
                held[path[len(region)]] += weight
        inner = max(held, key=held.get, default=None)
        if inner is None or held[inner] < MAIN_SHARE * sum(inside.values()):
            return set(inside)
        region = (*region, inner)


def main_paths(slots: dict[Path, dict]) -> set[Path]:
    """Paths of a template's slots that hold its main text.

    `chars` and `links` of a slot count the template's own pages; `all_pages`,
    `all_chars` and `all_links` all pages of the host. `fixed` slots have the same text on every page.
    """
    paths = _text_paths({path: slot["chars"] for path, slot in slots.items()})
    named = {path for path in paths if any(_tag(name) in _MAIN for name in path)}
    if named:
        return named
    shared = {path: slots[path]["all_chars"] / slots[path]["all_pages"] for path in paths
              if slots[path]["all_links"] <= MOST_LINKS * slots[path]["all_chars"]
              and not slots[path]["fixed"]}
    return _region(shared or {path: slots[path]["chars"] for path in paths
                              if slots[path]["links"] <= MOST_LINKS * slots[path]["chars"]})


_PARTIAL = pa.schema([("host", pa.string()), ("wrapper", pa.string())])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host from the pages of a batch, or from earlier wrappers."""
    for batch in batches:
        found: dict[str, Element] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            new = Element.of(read_blocks(page.as_py() or ""))
            if host in found:
                found[host].align(new)
            else:
                found[host] = new
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()),
             pa.array([json.dumps(w.dump()) for w in found.values()], pa.string())], schema=_PARTIAL)


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)),
                      F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, expression): the wrapper of each host."""

    def join(parts: pa.Array) -> pa.Array:
        rows = []
        for mine in parts.to_pylist():
            wrapper = Element.load(json.loads(mine[0]))
            for part in mine[1:]:
                wrapper.align(Element.load(json.loads(part)))
            rows.append({"whole": json.dumps(wrapper.dump()), "expression": wrapper.expression()})
        return pa.array(rows, pa.struct([("whole", pa.string()), ("expression", pa.string())]))

    joined = F.arrow_udf(join, "whole string, expression string")
    parts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(
        _fold, "host string, wrapper string")
    # Partial wrappers meet in two steps, so no task gets those of every batch of a large host.
    salted = (parts.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
                   .groupBy("host", "salt").agg(F.sort_array(F.collect_list("wrapper")).alias("parts"))
                   .select("host", joined("parts")["whole"].alias("wrapper")))
    return (salted.groupBy("host").agg(F.sort_array(F.collect_list("wrapper")).alias("parts"))
                  .select("host", joined("parts")["expression"].alias("expression")))


_SLOT = pa.struct([("path", pa.string()), ("chars", pa.int64()), ("links", pa.int64()),
                   ("low", pa.int64()), ("high", pa.int64())])
_FILLED = pa.struct([("template", pa.int64()), ("slots", pa.list_(_SLOT))])
_TEXTS = pa.struct([("template", pa.int64()),
                    ("blocks", pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string())])))])


def _places(blocks: list[Block]) -> tuple[int, dict[Path, int]]:
    """Number of the template that the blocks fill, and its slots in order."""
    places = {path: i for i, path in enumerate(sorted({block.path for block in blocks}))}
    name = "\n".join(map(" ".join, places)).encode("utf-8", "replace")
    return int.from_bytes(blake2b(name, digest_size=8).digest(), "big", signed=True), places


def _filled(html: pa.Array) -> pa.Array:
    """Template of each page, and what the page puts into its slots."""
    out = []
    for page in html:
        blocks = read_blocks(page.as_py() or "")
        template, places = _places(blocks)
        slots = [{"path": " ".join(path), "chars": 0, "links": 0, "low": 2**32, "high": -1} for path in places]
        for block in blocks:
            slot, code = slots[places[block.path]], crc32(block.text.encode())
            slot["chars"] += len(block.text)
            slot["links"] += block.link_chars
            slot["low"], slot["high"] = min(slot["low"], code), max(slot["high"], code)
        out.append({"template": template, "slots": slots})
    return pa.array(out, _FILLED)


def _texts(html: pa.Array) -> pa.Array:
    """Template of each page, and its texts with the slots they fill."""
    out = []
    for page in html:
        blocks = read_blocks(page.as_py() or "")
        template, places = _places(blocks)
        out.append({"template": template,
                    "blocks": [{"slot": places[block.path], "text": block.text} for block in blocks]})
    return pa.array(out, _TEXTS)


def _chosen(templates: pa.Array) -> pa.Array:
    """Per slot of a template, whether it holds main text."""
    out = []
    for slots in templates.to_pylist():
        paths = [tuple(slot["path"].split(" ")) if slot["path"] else () for slot in slots]
        main = main_paths(dict(zip(paths, slots)))
        out.append([path in main for path in paths])
    return pa.array(out, pa.list_(pa.bool_()))


def _count_slots(slots: DataFrame, *by: str) -> DataFrame:
    return slots.groupBy(*by).agg(
        F.sum("pages").alias("pages"), F.sum("chars").alias("chars"), F.sum("links").alias("links"),
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("first").alias("first"), F.max("last").alias("last"))


def _words(name: Column) -> Column:
    """Class, id and role names of an element."""
    return F.filter(F.split(name, r"\."), lambda _, i: i > 0)


def fixed_slots(slots: DataFrame) -> DataFrame:
    """(host, path, fixed): whether a slot has the same text on every page of its host.

    `slots` has one row per host and path. Names that only one page has are
    left out of the comparison.
    """
    named = slots.select("host", "path", "first", "last", F.explode(F.array_distinct(
        F.flatten(F.transform(F.split("path", " "), _words)))).alias("word"))
    single = (named.groupBy("host", "word").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                   .where("first = last").select("host", "word"))
    single = named.join(single, ["host", "word"]).groupBy("host", "path").agg(F.collect_set("word").alias("single"))

    def form(name: Column) -> Column:
        shared = F.array_except(_words(name), "single")
        return F.concat_ws(".", F.substring_index(name, ".", 1), shared,
                           F.when(F.size(shared) < F.size(_words(name)), "*"))

    forms = slots.join(single, ["host", "path"], "left").withColumn("form", F.when(
        F.col("single").isNull(), F.col("path")).otherwise(F.array_join(F.transform(F.split("path", " "), form), " ")))
    # A path with a name of a single page counts as that page, however many such paths the page has.
    pages = F.when(F.count("single") > 0, F.count_distinct("first")).otherwise(F.sum("pages"))
    fixed = forms.groupBy("host", "form").agg(
        ((pages >= LEAST_PAGES) & (F.min("low") == F.max("high"))).alias("fixed"))
    return forms.select("host", "path", "form").join(fixed, ["host", "form"]).select("host", "path", "fixed")


def main_slots(pages: DataFrame) -> DataFrame:
    """(host, template, main): per slot of each template of a host, whether it holds main text."""
    read = F.arrow_udf(_filled, "template long, slots array<struct<path: string, chars: long, links: long, "
                                "low: long, high: long>>")
    filled = (pages.select(host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("first"),
                           read("html").alias("page"))
                   .select("host", "first", "page.template", F.posexplode("page.slots").alias("slot", "found"))
                   .select("host", "template", "slot", "found.*", "first", F.col("first").alias("last"),
                           F.lit(1).alias("pages")))
    slots = stored(_count_slots(filled, "host", "template", "slot", "path"), "slots")
    shared = stored(_count_slots(slots, "host", "path"), "shared-slots")
    shared = shared.join(fixed_slots(shared), ["host", "path"]).select(
        "host", "path", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"),
        F.col("links").alias("all_links"), "fixed")
    known = F.struct("slot", "path", "chars", "links", "all_pages", "all_chars", "all_links", "fixed")
    return (slots.join(shared, ["host", "path"]).groupBy("host", "template")
                 .agg(F.sort_array(F.collect_list(known)).alias("slots"))
                 .select("host", "template", F.arrow_udf(_chosen, "array<boolean>")("slots").alias("main")))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of `pages`.

    Null and empty pages, and pages without main text, have empty text. Pages
    without a usable address count as one host. Repeated rows are extracted one
    by one; extra columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    main = stored(main_slots(pages).select(F.xxhash64("host", "template").alias("known"), "main"), "templates")
    read = F.arrow_udf(_texts, "template long, blocks array<struct<slot: int, text: string>>")
    texts = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"), read("html").alias("page"))
                  .select("page_id", "url", F.xxhash64("host", "page.template").alias("key"), "page.blocks"))
    kept = F.filter("blocks", lambda block: F.get("main", block["slot"]))
    return (texts.join(main, F.col("key") == F.col("known"), "left")
                 .select("page_id", "url", F.coalesce(F.array_join(kept["text"], " "), F.lit("")).alias("text"))
                 .withColumn("n_chars", F.length("text").cast("long")))
