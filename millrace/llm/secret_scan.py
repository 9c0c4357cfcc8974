"""Secrets in texts: passwords and tokens, access keys, private keys and the like, found by rules over a trigram index.

The index lists, for every run of three bytes, the documents that hold it. A rule's pattern tells which runs a match must
contain; only documents listed under all of them are searched with the pattern itself. A rule that requires none, such as
one for long hexadecimal numbers, is tried on every document. The index serves any later rules without reading texts again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as code
from re import _parser as patterns
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import blocks, distinct, text_bytes
from millrace.session import scratch_path


class Rule(NamedTuple):
    """A kind of secret: what its pattern matches counts if the group (0: the whole match) has at least so many characters."""

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 1

    @property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", least=40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s:/@]+:([^\s:/@]+)@", group=1, least=4),
)
MOST_OPTIONS = 64  # of one rule's query; a rule with more requires only what all of them have in common
SPANS = "array<struct<kind: string, start: int, end: int>>"


def required_trigrams(rule: Rule) -> list[set[int]]:
    """Options of which a matching text holds at least one whole: sets of trigrams, as numbers, of its ASCII lower case.

    An empty set means that a match requires no trigram.
    """
    def joined(options: set, node) -> set:
        """Options after one more part of the pattern; each is (last two known bytes, trigrams so far)."""
        op, value = node
        if op is code.LITERAL:
            return {after(option, chr(value)) for option in options}
        if op is code.IN and (some := few(value)):
            return {after(option, char) for option in options for char in some}
        if op is code.SUBPATTERN:
            return sequence(options, value[-1])
        if op is code.BRANCH:
            return {option for branch in value[1] for option in sequence(options, branch)}
        if op in (code.MAX_REPEAT, code.MIN_REPEAT, code.POSSESSIVE_REPEAT):
            least, most, part = value
            once = sequence(options, part) if least or most == 1 else {(b"", found) for _, found in options}
            if most == 1:
                return once | (options if not least else set())
            return {(b"", found) for _, found in once}
        if op in (code.AT, code.ASSERT, code.ASSERT_NOT):
            return options
        return {(b"", found) for _, found in options}

    def few(members: list) -> list[str]:
        """The characters of a class of up to eight, else none."""
        if not all(op is code.LITERAL for op, _ in members) or len(members) > 8:
            return []
        return [chr(char) for _, char in members]

    def after(option: tuple, char: str) -> tuple:
        tail, found = option
        for byte in char.encode().lower():
            tail += bytes([byte])
            if len(tail) == 3:
                found, tail = found | {int.from_bytes(tail)}, tail[1:]
        return tail, found

    def sequence(options: set, parts) -> set:
        for part in parts:
            options = joined(options, part)
            if len(options) > MOST_OPTIONS:
                options = {(b"", frozenset.intersection(*(found for _, found in options)))}
        return options

    sets = {found for _, found in sequence({(b"", frozenset())}, patterns.parse(rule.pattern))}
    return sorted((set(s) for s in sets if not any(other < s for other in sets)), key=sorted)


def index_trigrams(docs: DataFrame) -> DataFrame:
    """The index of all texts: trigram (a number) and doc_ids, with several rows per trigram.

    docs needs doc_id and text. Trigrams are runs of three bytes of the text's UTF-8 form, with A to Z as lower case.
    Rows with a null doc_id or text are not listed.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, texts in blocks(text_bytes(batch.column("text"))):
                data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int64)
                grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
                ends = np.cumsum([len(t) for t in texts])
                owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:len(grams)]
                inside = np.arange(len(grams)) + 3 <= ends[owner]
                pairs = distinct(grams[inside] << 32 | owner[inside])
                gram = pairs >> 32
                cuts = np.flatnonzero(np.diff(gram, prepend=-1))
                lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(gram)), pa.int32()),
                                                 pa.array(ids[first + (pairs & 0xFFFFFFFF)], pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(gram[cuts], pa.int32()), lists], ["trigram", "doc_ids"])

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(listed, "trigram int, doc_ids array<long>")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and kinds: the rules whose required trigrams a document holds. Rules that require none name no document."""
    queries = {rule.kind: options for rule in rules if all(options := required_trigrams(rule))}
    wanted = sorted({gram for options in queries.values() for option in options for gram in option})

    def holds(options: list[set[int]]) -> Column:
        return F.exists(F.array(*(F.lit(sorted(option)) for option in options)),
                        lambda option: F.size(F.array_except(option, "found")) == 0)

    found = index.where(F.col("trigram").isin(wanted)).select("trigram", F.explode("doc_ids").alias("doc_id")).groupBy(
        "doc_id").agg(F.collect_set("trigram").alias("found"))
    kinds = F.array_compact(F.array(F.lit(None).cast("string"), *(F.when(holds(options), kind) for kind, options in queries.items())))
    return found.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, index: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and secrets, an array of kind, start and end in characters, by start, then rule.

    docs needs doc_id and text; other columns are ignored. Matches of one rule do not overlap, those of different rules may.
    index is what index_trigrams made of the same texts, and is made when not given. Documents without doc_id cannot be
    listed in it and are searched with every rule. Null and empty texts have no secrets; repeated rows are answered each time.
    """
    spark = docs.sparkSession
    if index is None:
        path = scratch_path(spark, "trigram-index")
        index_trigrams(docs).write.parquet(path)
        index = spark.read.parquet(path)
    path = scratch_path(spark, "secret-candidates")
    candidates(index, rules).write.parquet(path)  # once written, its size decides whether it is sent to every executor
    everywhere = [rule.kind for rule in rules if not all(required_trigrams(rule))]
    every = F.lit([rule.kind for rule in rules])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, rule.regex) for rule in rules]
        for batch in batches:
            found = []
            for text, kinds in zip(batch.column("text").to_pylist(), batch.column("kinds").to_pylist(), strict=True):
                spans = [(*match.span(), rule.kind) for rule, regex in compiled if rule.kind in everywhere or rule.kind in kinds
                         for match in regex.finditer(text or "") if len(match[rule.group]) >= rule.least]
                found.append([{"kind": kind, "start": start, "end": end} for start, end, kind in sorted(spans, key=lambda s: s[0])])
            secrets = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), secrets], ["doc_id", "secrets"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = texts.join(spark.read.parquet(path), "doc_id", "left").select("doc_id", "text", F.coalesce(
        F.when(F.col("doc_id").isNull(), every), "kinds", F.array().cast("array<string>")).alias("kinds"))
    return marked.mapInArrow(search, f"doc_id long, secrets {SPANS}")


def run_find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of all documents: numbers of the three basic kinds, a digest of their places, and the places of all kinds."""
    base = [rule.kind for rule in RULES[:3]]
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    basic = F.filter("secrets", lambda s: s.kind.isin(base))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in base]

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *counts, F.sha2(places(basic), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
