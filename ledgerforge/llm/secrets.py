"""Secrets in text: plain findings, and credentials whose parts stand near one another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin
from ledgerforge.llm.decontaminate import let

#: Findings that stand by themselves: kind, pattern, shortest match. Of an assignment the value counts, group 2.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex"]
#: Parts that mean little alone: a name of a user or client, an unlabelled key, a place to log in, a short labelled value.
IDENTIFIER = r"(?i:client_id|user_?name|account|login|user)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@_.-]{3,}"
KEY = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z/+]{0,39}[0-9])(?=[a-z0-9/+]{0,39}[A-Z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"[a-z][a-z0-9+.-]{1,15}://[^\x20\x09-\x0D\"'<>]{4,}"
PARTS = {"identifier": IDENTIFIER, "key": KEY, "endpoint": ENDPOINT}
WEAK = [*PARTS, "short"]
#: Keys of any other length, which are often part of a name, an address or a labelled value; an access id is no key.
ANY_KEY = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z/+]*+[0-9])(?=[a-z0-9/+]*+[A-Z])(?![A-Za-z0-9/+]*AKIA[A-Z0-9]{12})" \
    r"[A-Za-z0-9/+]{16,}+={0,2}+(?![A-Za-z0-9+/=_-])"
BARE_KEY = f"({ANY_KEY})|{ENDPOINT}|{IDENTIFIER}|{ASSIGN}"
SPAN = "struct<start:int,kind:string,end:int>"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of whole numbers, what ``combine`` makes of it and all before it, from 0.

    Arrays grow by being copied, so this is done for groups of about as many
    numbers as there are groups: the time grows with the power 1.5 of the size.
    """
    none = F.array().cast("array<int>")

    def scan(items: Column, first: Column, with_own: bool) -> Column:
        def step(acc: Column, x: Column) -> Column:
            now = combine(acc["at"], x)
            return F.struct(now.alias("at"), F.concat(acc["out"], F.array(now if with_own else acc["at"])).alias("out"))
        return F.aggregate(items, F.struct(first.alias("at"), none.alias("out")), step)["out"]

    def over_groups(groups: Column) -> Column:
        before = scan(F.transform(groups, lambda g: F.aggregate(g, F.lit(0), combine)), F.lit(0), False)
        return F.flatten(F.zip_with(groups, before, lambda g, first: scan(g, first, True)))

    return let(values, lambda v: F.when(F.size(v) == 0, none).otherwise(let(grouped(v), over_groups)))


def grouped(items: Column) -> Column:
    """An array that isn't empty cut into groups of about as many items as there are groups."""
    width = F.ceil(F.sqrt(F.size(items))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.size(items), width), lambda i: F.slice(items, i, width))


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Start, kind and end (exclusive, in code points) of each leftmost match, from the text between matches."""
    def place(found: Column) -> Column:
        sizes = F.transform(found["matches"], lambda m: F.length(m))
        gaps = F.transform(F.slice(found["gaps"], F.lit(1), F.size(sizes)), lambda g: F.length(g))
        ends = running(F.zip_with(gaps, sizes, lambda g, m: g + m), lambda a, b: a + b)
        return F.zip_with(ends, sizes, lambda end, m: F.struct((end - m).alias("start"), F.lit(kind).alias("kind"), end.alias("end")))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), let(found, place)).otherwise(F.array().cast(f"array<{SPAN}>"))


def bare_keys(text: Column) -> Column:
    """Keys of 16 characters or more that stand outside of names, addresses and labelled values."""
    found = F.arrays_zip(spans(text, BARE_KEY, "key").alias("span"), F.regexp_extract_all(text, F.lit(BARE_KEY), F.lit(1)).alias("value"))
    found = F.transform(F.filter(found, lambda x: x["value"] != ""), lambda x: x["span"])
    return F.when(text.rlike(ANY_KEY), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Every finding of each document, as arrays ``base`` and ``linked`` of (start, kind, end).

    ``text_id`` is a hash of the text, for repeated ids.

    ``base`` holds labelled values of 8 characters or more, access ids and long
    hexadecimal strings. ``linked`` holds weak candidates (identifiers, bare
    keys, endpoints, shorter labelled values), each only where a part of another
    sort begins within ``scope`` characters of it: a key or short value needs an
    identifier, an access id or an endpoint; an identifier or endpoint needs a
    key or a labelled value of any length.

    The parts are joined by document and by stretches of ``scope`` characters,
    of which only the first and last place of each sort are kept, so a document
    full of candidates never pairs them all. Null texts count as empty;
    repeated ids with different texts are kept apart; all other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("labelled", F.arrays_zip(
        spans(F.col("text"), ASSIGN, "assign").alias("span"), F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)).alias("value")))
    long = F.transform(F.filter("labelled", lambda x: F.length(x["value"]) >= 8), lambda x: x["span"])
    short = F.transform(F.filter("labelled", lambda x: F.length(x["value"]) < 8), lambda x: F.struct(
        x["span"]["start"].alias("start"), F.lit("short").alias("kind"), x["span"]["end"].alias("end")))
    base = F.concat(long, spans(F.col("text"), ACCESS, "access"), spans(F.col("text"), HEX, "hex"))
    weak = F.concat(*[spans(F.col("text"), pattern, kind) for kind, pattern in PARTS.items()],
                    bare_keys(F.col("text")), short)
    # Written once: the patterns take most of the time, and the findings are read three times.
    found = pin(rows.select("doc_id", F.xxhash64("text").alias("text_id"), in_order(base).alias("base"),
                            in_order(weak).alias("weak")))

    parts = found.filter(F.size("weak") > 0).select("doc_id", "text_id", F.explode(F.concat("base", "weak")).alias("part"))
    parts = parts.select("doc_id", "text_id", "part", sort_of(F.col("part.kind")).alias("sort"), F.col("part.start").alias("start"),
                         F.floor(F.col("part.start") / scope).alias("stretch")).filter("sort is not null")
    edges = parts.groupBy("doc_id", "text_id", "stretch", "sort").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    near = edges.select("doc_id", "text_id", F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])).alias("stretch"),
                        F.col("sort").alias("other"), "low", "high")
    weak_parts = parts.filter(F.col("part.kind").isin(*WEAK)).dropDuplicates(["doc_id", "text_id", "part"])
    same = [weak_parts.doc_id.eqNullSafe(near.doc_id), weak_parts.text_id == near.text_id, weak_parts.stretch == near.stretch]
    close = (F.abs(near.low - weak_parts.start) <= scope) | (F.abs(near.high - weak_parts.start) <= scope) \
        | (near.low <= weak_parts.start) & (near.high >= weak_parts.start)
    linked = weak_parts.join(near, [*same, complements(weak_parts["sort"], near["other"]), close], "left_semi")
    linked = linked.groupBy("doc_id", "text_id").agg(in_order(F.collect_list("part")).alias("linked"))
    linked = linked.select(F.col("doc_id").alias("of"), F.col("text_id").alias("of_text"), "linked")
    return found.join(linked, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_id") == F.col("of_text")), "left").select(
        "doc_id", "text_id", "base", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")).alias("linked"))


def sort_of(kind: Column) -> Column:
    """What a finding contributes to a credential; a long hexadecimal string may be anything."""
    return F.when(kind.isin("identifier", "access"), "who").when(kind.isin("key", "assign", "short"), "secret").when(kind == "endpoint", "where")


def complements(a: Column, b: Column) -> Column:
    return (a == "secret") & (b != "secret") | (a != "secret") & (b == "secret")


def in_order(found: Column) -> Column:
    """By start, then by kind in the order in which kinds are listed."""
    listed = F.array(*map(F.lit, [*KINDS, *WEAK]))
    keyed = F.transform(found, lambda x: F.struct(x["start"], F.array_position(listed, x["kind"]), x["kind"], x["end"]))
    return F.transform(F.array_sort(keyed), lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))


def written(found: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with every finding, overlapping ones as one, replaced by ``mark``. ``found`` is in order."""
    def pieces(reach: Column) -> Column:
        # What stands before each finding, from the furthest end of those before it.
        before = F.zip_with(F.concat(F.array(F.lit(0)), F.slice(reach, F.lit(1), F.size(reach) - 1)), found,
                            lambda end, x: F.struct(end.alias("start"), x["start"].alias("end")))
        shown = F.filter(before, lambda x: x["end"] >= x["start"])
        # A place deep in a long text takes long to reach, so each group of pieces is first cut out as a whole.
        parts = F.transform(let(shown, grouped), lambda group: let(
            F.substring(text, group[0]["start"] + 1, F.element_at(group, -1)["end"] - group[0]["start"]),
            lambda part: F.array_join(F.transform(group, lambda x: F.concat(
                F.substring(part, x["start"] - group[0]["start"] + 1, x["end"] - x["start"]), F.lit(mark))), "")))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(reach, -1) + 1, F.length(text)))

    reach = running(F.transform(found, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(found) == 0, text).otherwise(let(reach, pieces))
