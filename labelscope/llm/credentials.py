"""Secrets in texts: passwords, access keys and hashes, and weak ones that stand beside another part of a login."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.spans import SPANS, count_kind, in_order, match_spans, no_spans, written
from labelscope.llm.tables import free_name, read_table, stored

# The kinds in the order in which spans with one start are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "linked")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"

# Parts of a login.  None of them is reported on its own.
IDENTIFIER = r"""(?i)(?<![a-z0-9])(?:user(?:_?name|_?id)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[a-z0-9._@-]{2,}+"""
ENDPOINT = r"""(?i)(?<![a-z0-9])(?:(?:https?|ftp|ssh|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]++|(?:host|server|endpoint|url)["']?\x20*[:=]\x20*["']?[a-z0-9.:/-]{4,}+)"""
# A weak secret has a digit, a sign or a capital letter inside its value, unlike most prose after a colon.
WEAK_SECRET = r"""(?i)(?<![a-z0-9])(?:pass(?:word|wd|phrase)?|pwd|pw|secret|token|auth|key)["']?\x20*[:=]\x20*["']?(?=[^\s"',;]*?(?:[0-9$%^&*+=/_@#~]|(?-i:[a-z][A-Z])))[^\s"',;]{4,}+"""
# A plain word may be a password too, but counts only beside an account, not beside an endpoint.
PLAIN_PASSWORD = r"""(?i)(?<![a-z0-9])(?:password|passwd|passphrase|pwd|pw)["']?\x20*[:=]\x20*["']?(?-i:[A-Za-z][a-z.!?-]{3,}+)(?![^\s"',;])"""

SCOPE = 200


def assigns(text: Column) -> Column:
    """A cheap test that most prose fails: the text holds an equals sign or a colon."""
    return F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))


def base_spans(text: Column) -> Column:
    """Assigned secrets of 12 or more characters, access key ids, and long hexadecimal strings."""
    return F.concat(
        F.when(
            assigns(text), match_spans(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 12)
        ).otherwise(no_spans()),
        F.when(F.contains(text, F.lit("AKIA")), match_spans(text, ACCESS, "access")).otherwise(no_spans()),
        match_spans(text, HEX, "hex"),
    )


def find_credentials(spark: SparkSession, docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """All rows and columns of ``docs`` but its ``text``, and ``spans``: secrets in every whole text.

    Clear patterns are always reported.  A weak candidate, such as a short password, is reported as ``linked``
    if an account identifier or an endpoint lies within ``scope`` characters of it, but not inside it.  A password
    that is a plain word needs an identifier.  The
    parts are intervals, joined on the row and on the cells of ``scope`` characters that an interval reaches; an
    access key id also serves as identifier.  A weak candidate that overlaps a clear one is not repeated.

    A null text counts as empty.  If ``docs`` has a column ``spans``, it is replaced.
    """
    docs = docs.drop("spans")
    row, parts = free_name(docs, "row_number"), free_name(docs, "parts")
    text = F.coalesce("text", F.lit(""))
    patterns = {"secret": WEAK_SECRET, "plain": PLAIN_PASSWORD, "identifier": IDENTIFIER, "endpoint": ENDPOINT}
    weak = F.concat(*(match_spans(text, pattern, kind) for kind, pattern in patterns.items()))
    found = stored(
        spark,
        docs.withColumn("spans", base_spans(text)).withColumn(parts, F.when(assigns(text), weak).otherwise(no_spans()))
        .withColumn(row, F.monotonically_increasing_id()).drop("text"),
        "credentials",
    )
    # Clear spans take part too: as identifiers, if they are access keys, and to rule out what they overlap.
    every = found.where((F.size(parts) > 0) & (F.size(parts) + F.size("spans") > 1)).select(F.col(row).alias("row"), F.explode(F.concat(F.col(parts), F.col("spans"))).alias("part")).select("row", "part.*")

    def cells(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope)))

    secrets = every.where("kind in ('secret', 'plain')").withColumn("cell", cells(F.col("start") - scope, F.col("end") + scope))
    others = every.where("kind not in ('secret', 'plain')").select(
        "row", F.col("kind").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"), cells(F.col("start"), F.col("end")).alias("cell")
    )
    within = (F.col("from") >= F.col("start")) & (F.col("to") <= F.col("end"))
    serves = F.col("other").isin("identifier", "access") | (F.col("other") == "endpoint") & (F.col("kind") == "secret")
    overlaps = ~F.col("other").isin("identifier", "endpoint") & (F.col("from") < F.col("end")) & (F.col("to") > F.col("start"))
    linked = (
        secrets.join(others, ["row", "cell"])
        .where((F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope))
        .groupBy("row", "start", "end", "value")
        .agg(F.max(serves & ~within).alias("usable"), F.max(overlaps).alias("known"))
        .where("usable and not known")
        .groupBy(F.col("row").alias(row))
        .agg(F.collect_list(F.struct("start", "end", F.lit("linked").alias("kind"), "value")).cast(SPANS).alias(parts))
    )
    return found.join(linked, row, "left").select(
        *(found[c] for c in docs.columns if c != "text"), in_order(F.concat(found["spans"], F.coalesce(linked[parts], no_spans())), KINDS).alias("spans")
    )


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the clear spans, and all spans of secrets in every document of the folder."""
    found = find_credentials(spark, read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "linked")
    return found.select(
        "doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
