"""Jobs that prepare the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from . import byte_bpe, exact_dedup, jaccard_join, mixing, quality, sharding, substring_dedup, url_filter, vector_dedup
from .chat_packing import pack_conversations, unpack_conversations
from .fill_middle import fill_in_middle, restored
from .manifest import dataset_proofs, fold_path, leaf_digest, siblings_text
from .vector_search import top_matches

URL_RULES = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"),
             url_filter.Rule("example.com/de/", "block"), url_filter.Rule("org/fr/", "allow")]


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of each document."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    return mixing.mix_sources(sized, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow, aliases included."""
    pages = read_table(spark, folder, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.page_links(pages))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every text's token ids and of the bytes they decode to."""
    ranks = byte_bpe.default_ranks()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(byte_bpe.ids_text(), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned from the labels outside a fixed third."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 20-word passages that appeared before."""
    cut = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of at least 0.98."""
    return vector_dedup.link_vectors(read_table(spark, folder, "embeddings"))


def chats_read_back(turns: DataFrame) -> DataFrame:
    """Lengths and digests of every conversation, read back from packed training text."""
    found = unpack_conversations(pack_conversations(turns))
    said = F.array_join(F.flatten(F.transform("turns", lambda t: F.array(t["role"], t["text"]))), "\n")
    return found.select(F.col("conversation").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"),
                        F.sha2(F.concat(said, F.lit("\n")), 256).alias("turns_sha256"), F.length("loss_text").cast("bigint").alias("loss_chars"),
                        F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its parts rearranged for filling in the middle, and what is restored from that."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def received_documents(docs: DataFrame) -> DataFrame:
    """Whether each document, whose text arrived as ``received_text``, is what the dataset's manifest vouches for."""
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*fields, docs["text"])
    received = F.when(~docs["text"].eqNullSafe(docs["received_text"]), leaf_digest(*fields, docs["received_text"]))
    proofs = dataset_proofs(docs.select("doc_id", "source", leaf.alias("leaf"), received.alias("received")))
    found = proofs.withColumn("folded_root", fold_path(F.coalesce("received", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings_text(F.col("path")), 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector among all others."""
    return top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
