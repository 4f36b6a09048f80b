"""Secrets in texts, told apart by how many owners use the same value.

Candidates are found with regular expressions inside each text.  Their value
hashes are then counted over the whole corpus: a value that many owners and
repositories carry is an example that people copy, while a value that only one
owner has looks like a live credential.  Everything runs as DataFrame
functions; a value never leaves its row except as a hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.numbering import numbered, unused
from keyledger.session import saved

#: Kind, pattern, the group that holds the value, and the value's least length.
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
#: A long run of letters and digits with both cases and two digits: a key of some unknown service.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9][A-Za-z_-]*[0-9])(?=[0-9a-z_-]*[A-Z])(?=[0-9A-Z_-]*[a-z])"
                    r"[A-Za-z0-9_-]{24,}", 0, 24)
#: Patterns that every text with a finding matches and that are cheap to rule out.
_SIGNS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{16}",
          "opaque": OPAQUE[1]}
EXAMPLE_OWNERS = 3
MARK = "[secret]"
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _before(values: Column, plus: Callable[[Column, Column], Column]) -> Column:
    """For every number of an array, what ``plus`` makes of 0 and all numbers before it.

    Arrays are copied when they grow, so they grow in blocks of ``BLOCK``.
    """
    none = F.expr("cast(array() as array<int>)")
    scan = lambda part, first: F.aggregate(
        part, F.struct(first.alias("at"), none.alias("seen")), lambda done, value: F.struct(
            plus(done["at"], value).alias("at"), F.array_append(done["seen"], done["at"]).alias("seen")),
        lambda done: done["seen"])
    blocks = lambda v: F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")),
                                   lambda i: F.slice(v, i * BLOCK + 1, BLOCK))
    return _with(_with(values, blocks), lambda parts: F.flatten(F.zip_with(
        parts, scan(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), plus)), F.lit(0)), scan)))


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind as structs of start, rank, end (code points), kind and value hash."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.arrays_zip(found.alias("length"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                        gaps.alias("gap"))  # one more gap than matches
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,value:string>>)")
    span = lambda row, at: F.struct(
        (at + row["gap"]).alias("start"), F.lit(rank).alias("rank"), (at + row["gap"] + row["length"]).alias("end"),
        F.lit(kind).alias("kind"), F.when(F.length(row["value"]) >= least, F.sha2(row["value"], 256)).alias("value"))
    spans = _with(rows, lambda r: F.filter(
        F.zip_with(r, _before(F.transform(r, lambda row: row["gap"] + F.coalesce(row["length"], F.lit(0))),
                              lambda a, b: a + b), span), lambda s: s["value"].isNotNull()))
    return F.when(text.rlike(_SIGNS[kind]), spans).otherwise(none)


def _told(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def judge_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner: str = "source",
                  repository: str = "lang") -> DataFrame:
    """Secrets of every text, with what the corpus says about their values.

    Returns per row ``doc_id``, the counts ``n_assign``, ``n_access`` and
    ``n_hex``, ``base_sha256`` (hash of the spans of these three kinds),
    ``spans`` (``kind:start:end``, in order), ``n_live`` and ``n_example``.
    A value found with ``EXAMPLE_OWNERS`` owners or more is an example, any
    other looks live.  Spans of kind ``opaque`` are reported only while their
    value looks live.  A repository is named by its owner and ``repository``.  A null text is empty, a null owner or repository
    counts as one of its own.  ``live_spans`` are the ``spans`` whose value looks live.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.array_sort(F.concat(*[_matches(text, i, *k) for i, k in enumerate((*BASE_KINDS, OPAQUE))])).alias("spans"),
    ).withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span"))
    holders = each.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1).alias("one"))
    owners = (holders.groupBy("value", "owner").agg(F.count("one").alias("repositories"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.join(owners, each["span.value"] == owners["value"])
              .filter((F.col("span.kind") != "opaque") | (F.col("owners") < EXAMPLE_OWNERS))
              .groupBy("row").agg(
                  F.array_sort(F.collect_list("span")).alias("judged"),
                  F.array_sort(F.collect_list(F.when(F.col("owners") < EXAMPLE_OWNERS, F.col("span")))).alias("alive"),
                  F.count_if(F.col("owners") < EXAMPLE_OWNERS).alias("n_live"),
                  F.count_if(F.col("owners") >= EXAMPLE_OWNERS).alias("n_example"),
                  F.max("repositories").alias("repositories")))
    base = lambda spans: F.filter(spans, lambda s: s["kind"] != "opaque")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    done = lambda df, spans, alive, live, example, repositories: df.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_told(base(F.col("spans"))), 256).alias("base_sha256"), _told(spans).alias("spans"),
        live.alias("n_live"), example.alias("n_example"), repositories.alias("most_repositories"),
        _told(alive).alias("live_spans"))
    zero = F.lit(0).cast("long")
    return done(found.filter(F.size("spans") == 0), F.col("spans"), F.col("spans"), zero, zero, zero).union(done(
        found.filter(F.size("spans") > 0).join(judged, "row", "left"),
        *[F.coalesce(c, F.slice("spans", 1, 0)) for c in ("judged", "alive")],
        *[F.coalesce(c, zero) for c in ("n_live", "n_example", "repositories")]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """What ``judge_secrets`` returns, but for ``live_spans``."""
    return judge_secrets(docs, id_col, text_col, **columns).drop("live_spans")


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text cut into ``blocks``; only theirs are read."""
    first = F.floor(start / BLOCK).cast("int")
    part = F.slice(blocks, first + 1, F.floor((end - 1) / BLOCK).cast("int") - first + 1)
    return F.when(end > start, F.array_join(part, "").substr(start % BLOCK + 1, end - start)).otherwise("")


def redact_secrets(docs: DataFrame, text_col: str = "text", **columns: str) -> DataFrame:
    """``docs`` with ``MARK`` in place of every secret that looks live; examples that people copy stay."""
    (rows, row), spans = numbered(docs), unused(docs, "_spans")
    found = (judge_secrets(rows, row, text_col, **columns).filter("live_spans <> ''")
             .select(F.col("doc_id").alias(row), F.split("live_spans", ",").alias(spans)))
    text = F.col(text_col)
    cuts = F.transform(spans, lambda span: F.struct(F.split(span, ":")[1].cast("int").alias("start"),
                                                    F.split(span, ":")[2].cast("int").alias("end")))
    clean = _with(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), lambda blocks: _with(
        cuts, lambda c: F.concat(
            F.array_join(F.zip_with(c, _before(c["end"], lambda a, b: F.greatest(a, b)), lambda cut, at: F.when(
                cut["start"] >= at, F.concat(_between(blocks, at, cut["start"]), F.lit(MARK))).otherwise("")), ""),
            _between(blocks, F.array_max(c["end"]), F.length(text)))))
    return (rows.join(found, row, "left")
            .withColumn(text_col, F.when(F.col(spans).isNull(), text).otherwise(clean)).select(*docs.columns))


def documents_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all texts of the table ``documents``; a source is an owner, each of its languages a repository."""
    return scan_secrets(spark.read.parquet(f"{base}/documents.parquet"))
