"""Jobs of ``(spark, data_dir)`` that apply the corpus operators to the tables
of a data folder: documents, pages, embeddings, benchmark and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.llm.common import held_out, read
from sellcast.llm.decontamination import benchmark_overlaps
from sellcast.llm.embedding_dedup import embedding_groups
from sellcast.llm.filter_audit import failure_masks, filter_orders, mask_counts
from sellcast.llm.language_id import fit_languages, identify_languages
from sellcast.llm.merkle import digest, fold, manifest
from sellcast.llm.mixing import mix_sources
from sellcast.llm.quality import rank_quality
from sellcast.llm.secret_scan import find_secrets
from sellcast.llm.simhash import simhash_groups
from sellcast.llm.topk_search import largest_products
from sellcast.llm.toxicity import score_toxicity
from sellcast.llm.url_filter import judge_urls
from sellcast.llm.warc import read_archives, write_archives
from sellcast.session import work_folder

#: Sites to keep or leave out: host, path, action.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors joined by a cosine of 0.9 or more."""
    return embedding_groups(read(spark, data_dir, "embeddings"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``."""
    return judge_urls(read(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, action string"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mixture of 1.5 times the corpus."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth."""
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = rank_quality(read(spark, data_dir, "documents"), labels, threshold=0.3)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and where."""
    return benchmark_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    folder = work_folder(spark, "web-archives")
    packages = write_archives(read(spark, data_dir, "pages"), folder)
    records = read_archives(packages, folder, payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out fifth."""
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a checksum of those of known form."""
    found = find_secrets(read(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every seventh
    document (by the checksum of its id) has a wrong ``n_chars``."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    copy = F.when(altered, digest("doc_id", "source", "lang", F.col("n_chars").cast("long") + 1, "text"))
    proved = manifest(read(spark, data_dir, "documents"), claimed=copy)
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return (proved.withColumn("folded_root", fold(F.coalesce("claimed", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def filter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of use."""
    masks = failure_masks(read(spark, data_dir, "documents"))
    return filter_orders(mask_counts(masks, read(spark, data_dir, "labels")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return largest_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
