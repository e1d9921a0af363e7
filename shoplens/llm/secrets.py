"""Secret scan with corpus-wide ownership frequency.

Every text is searched for assigned passwords and keys, access-key ids and long
hex strings, and for other long mixed-case tokens. A candidate's value is
hashed, and for each hash the distinct repositories and owners that hold it are
counted over the whole corpus. A value held by more than ``max_owners`` owners
is a widely copied example; the others look like live credentials. Values of the
three fixed kinds are always reported; a mixed token is reported only if it
belongs to few owners.

Counting is pre-aggregated before each shuffle, so a value that a third of all
documents hold costs a few rows per task; the join back to the documents is an
ordinary shuffle join that adaptive execution splits where a value is hot.

Odd rows: a null or empty text has no spans; a null repository or owner counts as
one more repository or owner; rows that repeat an id are scanned separately.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.sources import documents, keep

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")
KINDS = ("assign", "access", "hex", "mixed")

SPAN = "struct<kind:int,start:int,end:int,value:bigint>"


def spans_of(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, value) of the candidates, by start and then kind."""
    found = [(m.start(), m.end(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    taken = [(a, b) for a, b, _, _ in found]
    for m in MIXED.finditer(text):
        value = m[0]
        if (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)
                and not any(a < m.end() and m.start() < b for a, b in taken)):
            found.append((m.start(), m.end(), 3, value))
    return sorted(found, key=lambda s: (s[0], s[2]))


def written(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind, _ in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"counts": [], "digest": [], "found": []}
        for text in batch.column("text"):
            spans = spans_of(text.as_py() or "")
            base = [s for s in spans if s[2] < 3]
            out["counts"].append([sum(s[2] == k for s in base) for k in range(3)])
            out["digest"].append(hashlib.sha256(written(base).encode()).hexdigest())
            out["found"].append([{
                "kind": k, "start": a, "end": b,
                "value": int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True),
            } for a, b, k, v in spans])
        kinds = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
        columns = [batch.column(c) for c in ("doc_id", "repository", "owner")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(out["counts"], pa.list_(pa.int64())), pa.array(out["digest"], pa.string()),
             pa.array(out["found"], kinds)],
            names=["doc_id", "repository", "owner", "counts", "digest", "found"])


def find_secrets(docs: DataFrame, max_owners: int = 2, doc_id: str = "doc_id", text: str = "text",
                 repository: str = "source", owner: str = "source") -> DataFrame:
    """One row per document with its spans and what the corpus says of them.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, found (array of
    kind, start, end, owners, repositories, live; by start, then kind). Offsets
    count characters; ends are exclusive.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"))
    kind = dict(docs.select(F.col(doc_id).alias("doc_id")).dtypes)["doc_id"]
    scanned = rows.mapInArrow(_scan, f"doc_id {kind}, repository string, owner string, counts array<bigint>, "
                                     f"digest string, found array<{SPAN}>")
    scanned = keep(scanned.withColumn("row", F.monotonically_increasing_id()))
    each = scanned.select("row", "repository", "owner", F.explode("found").alias("span"))
    hashes = each.groupBy(F.col("span.value").alias("value"), "repository", "owner").agg(F.lit(1).alias("one"))
    missing = F.lit("\0")
    held = hashes.groupBy("value").agg(
        F.count_distinct(F.coalesce("repository", missing)).alias("repositories"),
        F.count_distinct(F.coalesce("owner", missing)).alias("owners"))
    judged = (
        each.select("row", "span", F.col("span.value").alias("value")).join(held, "value")
        .withColumn("live", F.col("owners") <= max_owners)
        .where(F.col("live") | (F.col("span.kind") < 3))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
            "span.start", "span.kind", "span.end", "owners", "repositories", "live"))).alias("found"))
    )
    counts = [F.col("counts")[i].alias(f"n_{KINDS[i]}") for i in range(3)]
    return scanned.drop("found").join(judged, "row", "left").select(
        "doc_id", *counts, F.col("digest").alias("base_sha256"),
        F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int,owners:bigint,"
                                           "repositories:bigint,live:boolean>>")).alias("found"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of all documents as text, with the number that look live."""
    names = F.array(*[F.lit(k) for k in KINDS])
    one = lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.concat_ws(",", F.transform("found", one)).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("found", lambda s: ~s["live"])).cast("long").alias("n_widely_copied"))


HIDE = "_spans_to_hide"


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column(HIDE).to_pylist(), strict=True):
            if spans:
                parts, at = [], 0
                for s in sorted(spans, key=lambda s: s["start"]):
                    if s["end"] > at:
                        parts += [text[at:max(at, s["start"])], "[secret]"] if s["start"] >= at else []
                        at = s["end"]
                text = "".join(parts) + text[at:]
            texts.append(text)
        names = [n for n in batch.schema.names if n != HIDE]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names=names)


def redact_secrets(docs: DataFrame, max_owners: int = 2) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``[secret]``.

    Widely copied examples stay. Needs one row per doc_id; rows whose doc_id is
    null pass unchanged.
    """
    live = find_secrets(docs, max_owners).select("doc_id", F.filter("found", lambda s: s["live"]).alias(HIDE))
    live = live.where(F.size(HIDE) > 0)
    joined = docs.join(live, "doc_id", "left").select(*docs.columns, HIDE)
    return joined.mapInArrow(_redact, docs.schema)
