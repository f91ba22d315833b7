"""Reports of the text operators over the tables ``documents``, ``benchmark`` and ``embeddings`` of one folder.

Each function takes the session and the folder, runs one operator over the
whole tables with its usual parameters, and returns figures and digests that
can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import credentials, decontaminate, language, licenses, likelihood, mixing, pieces, quality, repeats, similarity, whitening
from ledgerloom.llm.rows import keyed_texts, with_results
from ledgerloom.session import table


def _share(parts: int) -> Column:
    """Which of ``parts`` shares a document falls into, by its id; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def license_report(spark: SparkSession, base: str) -> DataFrame:
    """License notices: where the known phrases stand, and the labels of all notices found."""
    found = licenses.license_notices(table(spark, base, "documents"))
    phrase = F.filter("places", lambda p: (p["notice"] < len(licenses.PHRASES)) & p["whole"])
    rows = found.withColumn("base", F.coalesce(phrase, F.slice("places", 1, 0)))

    def labels(places: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(f"{places}.label")), ","), F.lit(""))

    return rows.select("doc_id", "n_words", F.coalesce(F.when(F.col("base").isNotNull(), F.size("base")), F.lit(0)).cast("long").alias("n_base"),
                       F.array_min("base.start").cast("long").alias("first_word"), F.array_max("base.start").cast("long").alias("last_word"),
                       labels("base").alias("base_labels"), labels("places").alias("labels"),
                       F.coalesce(F.array_max("places.cover"), F.lit(0.0)).alias("score"))


def likelihood_report(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of each text; a tenth of the documents, by id, is held out from training."""
    docs, held = table(spark, base, "documents"), F.coalesce(_share(10) == 0, F.lit(True))
    scores = likelihood.score_texts(docs, ~held)
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each text: counts and a digest of the main kinds, and all places."""
    docs = table(spark, base, "documents")
    rows = with_results(keyed_texts(docs).drop("text"), credentials.find_secrets(docs))
    main = F.filter("spans", lambda s: s["nth"] < 3)

    def listed(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))

    def count(kind: str) -> Column:
        own = F.filter("spans", lambda s: s["kind"] == kind)
        return F.coalesce(F.when(F.col("spans").isNotNull(), F.size(own)), F.lit(0)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(main), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mixing_report(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    plan = mixing.plan_mix(table(spark, base, "documents"))
    return plan.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality figures of each text and whether it is kept."""
    rows = quality.check_quality(table(spark, base, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                       (~failed & ~F.col("depleted")).alias("kept"), "n_kept")


def repeats_report(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from each text because an earlier document has the passage, and a digest of the rest."""
    rows = repeats.remove_repeats(table(spark, base, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    rows = decontaminate.benchmark_passages(table(spark, base, "documents"), table(spark, base, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return rows.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                       (hit > 0).alias("contaminated"))


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """The language of each text; a third of the documents, by id, is held out from training."""
    docs, held = table(spark, base, "documents"), F.coalesce(_share(3) == 1, F.lit(True))
    found = language.identify_language(docs, language.train_profiles(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def similarity_report(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similarity.similar_documents(table(spark, base, "documents")).select("doc_id", "n_shingles", "component_id")


def pieces_report(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Token ids of each text and what they decode to. The model defaults to the 32k one in the folder ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.decode_ids(pieces.encode_texts(table(spark, base, "documents"), model_file), model_file)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def whitening_report(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates of each embedding on the 32 main axes of variance, one row for each axis."""
    vectors = whitening.integer_vectors(table(spark, base, "embeddings").select("vec_id", "embedding")).drop("embedding")
    axes = whitening.main_axes(vectors)
    rows = whitening.whiten(vectors, axes).select("vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened"))
    shares = F.array(*(F.lit(float(v / axes.total)) for v in axes.values)) if len(axes.values) else F.array().cast("array<double>")
    return rows.select("vec_id", (F.col("axis") + 1).alias("component"), F.lit(axes.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, "axis").alias("explained"), F.lit(whitening.identity_error(vectors, axes)).alias("identity_error"))
