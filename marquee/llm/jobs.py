"""The operators of this package applied to whole tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (contamination, exact_dedup, language_id, license_scan, line_dedup, mixing, ngram_join, periodic_runs, piece_transducer,
                         prefix_trie, sharding, topk_search, url_filter)
from marquee.session import ship_package, stored, work_dir

SHARDS = 24
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, where it goes when a shard is added, and after evening out bytes.

    The shard depends on the document's id and the number of shards alone.
    ``rebalanced_shard`` follows a later version of the slot map, edited so
    that the shards hold about the same number of bytes.
    """
    records = stored(sharding.text_records(_table(spark, data_dir, "documents")), "shard_records")
    path = work_dir(spark, "slot_map")
    current = sharding.save_map(sharding.first_map(spark, SHARDS), path)
    grown = sharding.add_shard(current, SHARDS)
    even = sharding.save_map(sharding.even_out_bytes(current, sharding.slot_sizes(records), SHARDS), path)
    placed = sharding.place(records, current, ["doc_id", "text_crc32", "size"])
    return (placed.join(F.broadcast(grown.select("virtual_slot", F.col("shard").alias("grown_shard"))), "virtual_slot")
            .join(F.broadcast(even.select("virtual_slot", F.col("shard").alias("rebalanced_shard"))), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
                    "virtual_slot", "rebalanced_shard"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model trained on two thirds of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.train(documents.filter(~language_id.held_out(F.col("doc_id"))))
    return (documents.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                             language_id.language_of(model, F.col("text"), documents).alias("language"))
            .select("doc_id", "held_out", "language.lang_pred", "language.score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, covering rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return (url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and which document of it stays."""
    groups = exact_dedup.group_copies(*exact_dedup.in_two_loads(_table(spark, data_dir, "documents")))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring other vectors of every vector whose id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk_search.quantized(F.col("embedding")).alias("vector"))
    return topk_search.top_k(vectors, F.col("id") % 100 == 0)


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document and whether decoding them gives the text back.

    ``model_file`` defaults to the BPE model in the folder that TOKENIZER_DIR names.
    """
    documents = _table(spark, data_dir, "documents")
    model = piece_transducer.compile_model(spark, model_file or default_model())
    encoded = documents.select("doc_id", piece_transducer.encode_and_restore(F.col("text"), model).alias("e"))
    return encoded.select("doc_id", F.size("e.token_ids").alias("n_tokens"), "e.restored", "e.token_ids")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of four-word shingles and near-copy component of every document, at a similarity of 0.85."""
    return ngram_join.near_copies(_table(spark, data_dir, "documents"), width=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the checksum of what stays of every document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex.empty(spark).add(documents)
    return line_dedup.drop_repeated_lines(documents, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


#: Shares of the tokens that each kind of document should have in the mixture.
DOMAIN_WEIGHTS = {"clean": 0.94, "poor": 0.04, "toxic": 0.02}


def train_domains(spark: SparkSession, data_dir: str) -> mixing.DomainModel:
    """The domain classifier, trained on the labelled documents."""
    labels = _table(spark, data_dir, "labels").dropDuplicates(["doc_id"])
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return mixing.train(_table(spark, data_dir, "documents").join(labels.select("doc_id", domain.alias("domain")), "doc_id"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain posteriors, rate and whole copies of every document in a mixture of mostly clean text."""
    documents = _table(spark, data_dir, "documents")
    model = train_domains(spark, data_dir)
    members = stored(documents.select("doc_id", mixing.membership(F.col("text"), model, documents).alias("m"))
                     .select("doc_id", "m.*"), "domain_members")
    steps = mixing.fit_rates(members, mixing.reachable_targets(members, DOMAIN_WEIGHTS, model.domains))
    return (members.withColumn("rate", mixing.rate_of(F.col("posteriors"), steps))
            .select("doc_id", F.col("tokens").alias("n_tokens"),
                    *[F.get("posteriors", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(model.domains)],
                    "rate", mixing.copies(F.col("rate"), F.col("doc_id")).alias("copies")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage of ten words or more, and the items concerned."""
    found = contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def conversation_beginnings(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of ``conversations(conv_id, turns)``, with what sharing it saves.

    Two thirds of the conversations are stored first; the others then join them as a later batch.
    """
    ship_package(conversations.sparkSession)
    late = F.pmod(F.xxhash64("conv_id", F.lit("load")), F.lit(3)) == 1
    trie = prefix_trie.PrefixTrie().insert(conversations.filter(~late)).insert(conversations.filter(late))
    nodes = stored(trie.expanded(), "conversation_trie")
    above = nodes.select(F.col("beginning").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ids = prefix_trie.id_lists(trie.ends).withColumnRenamed("end", "beginning")
    return (nodes.join(above, "parent", "left").join(ids, "beginning", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def periodic_stretches(documents: DataFrame) -> DataFrame:
    """Number, longest one and checksum of every document's periodic runs, and the checksum of its text without their repetitions."""
    ship_package(documents.sparkSession)
    found = documents.select("doc_id", periodic_runs.repeated_stretches(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"].cast("string"), F.lit("\n")))), "")
    return (found.withColumn("longest", F.when(F.size("runs") > 0, longest))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.shorter")).alias("length"), "longest.period",
                    F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
