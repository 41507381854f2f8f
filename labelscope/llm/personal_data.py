"""Personal data: e-mail and IP addresses, cards and phone numbers, and the terms that give them away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.spans import SPANS, bound, count_kind, in_order, match_spans, no_spans, replaced, written
from labelscope.llm.tables import free_name, read_table, stored

# The kinds in the order in which spans with one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "term")

# A match can only start where a run of its first characters starts, or right after the match before.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
# Terms are runs of characters other than ASCII white space, punctuation and symbols.
BREAK = r"\x00-/:-@\[-`{-\x7f"
TERM = rf"(?<=[{BREAK}])[^{BREAK}]++(?=[{BREAK}])"

GENERALISE_FROM = 0.7
REMOVE_FROM = 0.9
# Characters from an entity after which standing near it counts half, and words on each side that make up a passage.
REACH = 80
PASSAGE = 8


def base_spans(text: Column) -> Column:
    """E-mail and IP addresses, card numbers that pass the Luhn check, and phone numbers of 10 to 15 digits."""

    def digits(match: Column) -> Column:
        return F.regexp_replace(match, "[^0-9]", "")

    return F.concat(
        F.when(F.contains(text, F.lit("@")), match_spans(text, EMAIL, "email")).otherwise(no_spans()),
        match_spans(text, IP, "ip", lambda m: m.rlike(IP_PARTS)),
        match_spans(text, CARD, "card", lambda m: F.length(digits(m)).between(14, 19) & F.call_function("luhn_check", digits(m))),
        F.when(
            F.contains(text, F.lit("+")), match_spans(text, PHONE, "phone", lambda m: F.length(digits(m)).between(10, 15))
        ).otherwise(no_spans()),
    )


def words_near(holders: DataFrame, frequent: DataFrame) -> DataFrame:
    """The words outside the ``spans`` of texts: ``row, term, start, end``, the characters to the nearest span as
    ``distance``, and a hash of the words around it as ``passage``.

    Terms that ``frequent`` (term, n_term) counts in more documents than the text's ``n_limit`` are left out.
    """

    def with_passages(found: Column) -> Column:
        return bound(
            found["value"],
            lambda values: F.transform(
                found,
                lambda w, i: F.struct(
                    (w["start"] - 1).alias("start"), (w["end"] - 1).alias("end"), F.lower(w["value"]).alias("term"),
                    F.xxhash64(F.slice(values, F.greatest(i + 1 - PASSAGE, F.lit(1)), F.lit(2 * PASSAGE + 1))).alias("passage"),
                ),
            ),
        )

    padded = F.concat(F.lit(" "), "text", F.lit(" "))
    words = holders.select("row", "n_limit", F.explode(bound(match_spans(padded, TERM, "term"), with_passages)).alias("w")).select("row", "n_limit", "w.*")
    too_frequent = (words["term"] == frequent["term"]) & (frequent["n_term"] > words["n_limit"])
    words = words.join(frequent, too_frequent, "left_anti").drop("n_limit")
    spans = holders.select("row", F.explode("spans").alias("s")).select("row", "s.start", "s.end")
    both = words.unionByName(spans, allowMissingColumns=True)
    is_span, by_row = F.col("term").isNull(), Window.partitionBy("row")
    before = F.max(F.when(is_span, F.col("end"))).over(by_row.orderBy("start"))
    after = F.min(F.when(is_span, F.col("start"))).over(by_row.orderBy(F.desc("start")))
    # A word that overlaps a span has a negative distance.
    return both.withColumn("distance", F.least(F.col("start") - before, after - F.col("end"))).where(~is_span & (F.col("distance") >= 0))


def find_personal_data(
    spark: SparkSession,
    docs: DataFrame,
    generalise_from: float = GENERALISE_FROM,
    remove_from: float = REMOVE_FROM,
) -> DataFrame:
    """All rows and columns of ``docs`` (with a column ``text``) and ``spans``: personal data in every whole text.

    Each address or number found is a protected entity, and any word of a document that holds it may reveal it.
    How strongly a term t reveals an entity e follows from the corpus: with n(x) the number of documents that
    hold x, and N all documents, disclosure is log(N p n(t,e) / n(t) n(e)) / log(N / n(e)): 1 if t occurs only
    with e, 0 if the two are independent.  From ``generalise_from`` on a term is a span of kind ``term``
    whose value is ``generalise``, from ``remove_from`` on ``remove``.

    The factor p = s / (s + 1) smooths the estimate, where s is the evidence.  Each further passage that t shares
    with e adds 1; copies of a passage do not.  The first passage holds many words that have nothing to do
    with e, so it counts 1 / (1 + (d / ``REACH``)^2), with d the characters between t and the nearest personal data.
    A revealing term is marked wherever it stands in a document that holds the entity.
    Entities found in the same documents, such as one person's address and phone number, are rated as one.

    A null text counts as empty.  Repeated rows are judged alike.  If ``docs`` has a column ``spans``, it is replaced.
    """
    row, marked = free_name(docs, "row_number"), free_name(docs, "terms")
    docs = docs.drop("spans")
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("spans", base_spans(text)).withColumn(row, F.monotonically_increasing_id())
    found = stored(spark, found, "personal-data")
    holders = found.where(F.size("spans") > 0).select(F.col(row).alias("row"), "text", "spans")

    entities = holders.select("row", F.explode("spans").alias("e")).select("row", F.concat_ws(":", "e.kind", F.lower("e.value")).alias("entity")).distinct()
    # Entities of the same documents have the same sum of row hashes.
    held_in = entities.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_entity"), F.bit_xor(F.xxhash64("row")).alias("rows"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("rows_again")
    )
    group = F.struct("n_entity", "rows", "rows_again").alias("group")
    groups = stored(spark, entities.join(held_in, "entity").select("row", group).distinct(), "entity-groups")

    distinct_words = F.array_distinct(F.split(F.lower("text"), f"[{BREAK}]+"))
    n_term = docs.select(F.explode(distinct_words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    n_term = stored(spark, n_term.where("term <> ''"), "term-counts")
    n_all, n_entity = F.lit(float(found.count())), F.col("group.n_entity")
    # As n(t,e) <= n(e) and p < 1, no term in more documents than this can reach the lower threshold.
    limit = lambda n: F.pow(n, F.lit(generalise_from)) * F.pow(n_all, F.lit(1 - generalise_from)) * (1 + 1e-9)
    limits = groups.groupBy("row").agg(limit(F.max(n_entity)).alias("n_limit"))
    frequent = n_term.where(F.col("n_term") > limit(F.lit(1.0)))

    # Searching words takes long for the size of the texts, so these are dealt evenly to a set number of tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    holders = holders.repartition(tasks, "row").join(limits.repartition(tasks, "row"), "row")
    words = stored(spark, words_near(holders, frequent), "words-near-personal-data")
    in_document = words.groupBy("row", "term").agg(F.min("passage").alias("passage"), F.min("distance").alias("distance")).join(groups, "row")
    together = (
        in_document.groupBy("group", "term", "passage").agg(F.count(F.lit(1)).alias("n"), F.min("distance").alias("distance"))
        .groupBy("group", "term").agg(F.count(F.lit(1)).alias("passages"), F.sum("n").alias("n_both"), F.min("distance").alias("distance"))
    )
    evidence = F.col("passages") - 1 + 1 / (1 + F.pow(F.col("distance") / REACH, 2))
    disclosure = 1 + F.log(F.col("n_both") / F.col("n_term") * evidence / (evidence + 1)) / F.log(n_all / n_entity)
    revealing = (
        together.where(n_entity < n_all).join(n_term, "term")
        .withColumn("disclosure", disclosure).where(F.col("disclosure") >= generalise_from)
        .select("group", "term", F.when(F.col("disclosure") >= remove_from, "remove").otherwise("generalise").alias("value"))
    )
    judged = in_document.join(revealing, ["group", "term"]).groupBy("row", "term").agg(F.max("value").alias("value"))
    terms = (
        words.join(judged, ["row", "term"])
        .groupBy(F.col("row").alias(row))
        .agg(F.collect_list(F.struct("start", "end", F.lit("term").alias("kind"), "value")).cast(SPANS).alias(marked))
    )
    terms = stored(spark, terms, "revealing-terms")
    # Only texts with personal data can hold terms, so the others are not moved.
    marked_texts = found.where(F.size("spans") > 0).join(terms, row, "left")
    every = in_order(F.concat("spans", F.coalesce(F.col(marked), no_spans())), KINDS)
    return marked_texts.select(*docs.columns, every.alias("spans")).unionByName(found.where(F.size("spans") == 0).select(*docs.columns, "spans"))


def sanitise(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data taken out of ``text``, and ``n_chars``, if there is one, brought in line.

    An address or number becomes its kind in brackets, a term to generalise ``[TERM]``; a term to remove leaves
    nothing.  Texts without findings, null ones included, stay as they are.
    """
    found = find_personal_data(spark, docs, **options)
    mark = lambda s: F.when(s["value"] == "remove", "").when(s["kind"] == "term", "[TERM]").otherwise(
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    )
    clean = found.withColumn("text", replaced(F.col("text"), F.col("spans"), mark))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("spans") == 0, F.col("n_chars")).otherwise(F.length("text")).cast("long"))
    return clean.select(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the base spans, and all spans of personal data in every document of the folder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(spark, docs).drop("text")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
