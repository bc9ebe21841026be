"""Finds credentials in text, and links the parts of multipart credentials.

Some strings are secrets by their form alone: an assignment to a name such as
``password``, an access key id, a long hexadecimal token.  Others are weak
signs: a bare 40-character key or a host address means little, but next to an
access key id it completes a credential.  Weak candidates are reported only when
their complementary parts lie within the same scope, ``SCOPE`` characters.

Everything runs in Spark expressions.  The interval join of the parts is one
ordered pass per document: the nearest part before and after each candidate
decides, so many parts in one document never meet in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents, small_side
from keyfold.session import ensure_checkpoint_dir

SCOPE = 200

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}+"
BARE_KEY = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"(?<![\w.])(?:https?://[\w.-]+(?::\d+)?|(?:\d{1,3}\.){3}\d{1,3}(?::\d+)?)(?![\w.]*\w)"

#: Kinds in report order: those that count alone, then the weak ones.
ALONE = ("assign", "access", "hex")
WEAK = ("key", "endpoint")


def _matches(text: Column, pattern: str, possible: Column, value_group: int = 0) -> Column:
    """(gap, size, value) of every match: characters since the last match, its length, and one group's length.

    The text between matches gives the gaps, so positions follow by summing up.
    """
    p = F.lit(pattern)
    found = F.arrays_zip(F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap"),
                         F.transform(F.regexp_extract_all(text, p, F.lit(0)), lambda x: F.length(x)).alias("size"),
                         F.transform(F.regexp_extract_all(text, p, F.lit(value_group)), lambda x: F.length(x)).alias("value"))
    return F.when(possible, found)


def _spans(texts: DataFrame) -> DataFrame:
    """(doc, kind, first, end) of all candidate spans, in code points."""
    text = F.col("text")
    assigned = (text.contains("=") | text.contains(":")) & text.rlike(ASSIGNMENT)
    access = text.contains("AKIA")
    kinds = [("assign", _matches(text, ASSIGNMENT, assigned, 1)), ("access", _matches(text, ACCESS_ID, access)),
             ("hex", _matches(text, HEXADECIMAL, text.rlike(HEXADECIMAL))),
             ("key", _matches(text, BARE_KEY, access)), ("endpoint", _matches(text, ENDPOINT, access))]
    so_far = Window.partitionBy("doc", "kind").orderBy("at")
    return (texts.select("doc", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), m.alias("found")) for k, m in kinds])).alias("k"))
            .where(F.size("k.found") > 1)
            .select("doc", "k.kind", F.posexplode("k.found").alias("at", "m"))
            .select("doc", "kind", "at", "m.gap", "m.size", "m.value").dropDuplicates(["doc", "kind", "at"])
            .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far))
            .where(F.col("size").isNotNull() & ((F.col("kind") != "assign") | (F.col("value") >= 6)))
            .select("doc", "kind", (F.col("end") - F.col("size")).alias("first"), "end"))


def _linked(spans: DataFrame) -> DataFrame:
    """Spans that count alone, and weak ones whose complementary parts are in scope.

    A bare key needs an access id.  An endpoint needs an access id and a secret:
    an assignment, a hexadecimal token, or a bare key.
    """
    before = Window.partitionBy("doc").orderBy("first", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("doc").orderBy("first", "end", "kind").rowsBetween(1, Window.unboundedFollowing)
    near = lambda part: (
        F.coalesce(F.col("first") - F.max(F.when(part, F.col("end"))).over(before) <= SCOPE, F.lit(False))
        | F.coalesce(F.min(F.when(part, F.col("first"))).over(after) - F.col("end") <= SCOPE, F.lit(False)))
    access = F.col("kind") == "access"
    secret = F.col("kind").isin("assign", "hex", "key")
    complete = (F.when(F.col("kind") == "key", F.col("by_access"))
                .when(F.col("kind") == "endpoint", F.col("by_access") & F.col("by_secret")).otherwise(True))
    return spans.withColumn("by_access", near(access)).withColumn("by_secret", near(secret)).where(complete)


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) for every document; spans are (first, order, kind, end), sorted.

    Positions count code points and ``end`` is exclusive.  ``order`` is the
    kind's place in the report order.  A null or empty text has no spans.  Rows
    that repeat an id and its text get the same result.  Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("doc"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = F.array_position(F.array(*map(F.lit, ALONE + WEAK)), F.col("kind")).cast("int")
    found = (_linked(_spans(texts)).groupBy("doc").agg(F.sort_array(F.collect_list(
        F.struct(F.col("first").cast("long").alias("first"), order.alias("order"), "kind", F.col("end").cast("long").alias("end"))))
        .alias("spans")).checkpoint())
    return texts.select("id", "doc").join(small_side(found, 200), "doc", "left").select(
        "id", F.coalesce("spans", F.array().cast("array<struct<first:bigint,order:int,kind:string,end:bigint>>")).alias("spans"))


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts, a digest of those that count alone, and all spans as text."""
    found = find_secrets(read_documents(spark, tables_dir))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")
    alone = F.filter("spans", lambda s: s["order"] <= len(ALONE))
    return found.select(F.col("id").alias("doc_id"), *map(of, ALONE), F.sha2(listed(alone), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
