"""Encoding corpus text as subword ids for the classifier.

The vocabulary comes from the ``wordpiece_vocab`` table; texts are the
labelled corpus narratives. Encoded rows are written per split so training
reads ids, not text, on every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import presets as P
from faultline.operators import tokenization as T
from faultline.operators.stacking import add_row_ordinal
from faultline.plans import records as R
from faultline.plans import splitting as J
from faultline.sources.tables import read_table, write_table
from faultline.sources.workspace import run_dir, stored_copy

VOCAB_TABLE = "wordpiece_vocab"


def vocabulary(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    return T.load_vocabulary(read_table(spark, tables_dir, VOCAB_TABLE))


def tokenized_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus narrative as WordPiece ids wrapped in [CLS] ... [SEP], untruncated."""
    corpus = R.labelled_corpus(spark, tables_dir)
    return T.tokenize(corpus, vocabulary(spark, tables_dir), keep=("id",)).select("id", "ids", "n_tokens")


def padded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus ids cut to 512 keeping [SEP], padded, with attention mask and segment ids."""
    vocab = vocabulary(spark, tables_dir)
    tokens = T.tokenize(R.labelled_corpus(spark, tables_dir), vocab, keep=("id",))
    return T.pad_truncate(tokens, P.MAX_LENGTH, vocab).select("id", "input_ids", "attention_mask", "token_type_ids")


def encode_split_rows(prepared: DataFrame, vocab: dict[str, int], max_length: int = P.MAX_LENGTH) -> DataFrame:
    """(id, split, text, label, input_ids, attention_mask, token_type_ids) for split rows."""
    rows = prepared.select("id", "split", "text", F.col("label_id").cast("int").alias("label"))
    tokens = T.tokenize(rows, vocab, keep=("id", "split", "text", "label"))
    padded = T.pad_truncate(tokens, max_length, vocab)
    return padded.select("id", "split", "text", "label", "input_ids", "attention_mask", "token_type_ids")


def fold_rows(spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD) -> DataFrame:
    """The prepared rows of one fold (assignments with text)."""
    return J.prepare_corpus_frame(R.labelled_corpus(spark, tables_dir), folds=[fold])


def encode_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fold: int = P.TRAIN_FOLD) -> DataFrame:
    """Every split row of one fold encoded to fixed length; written per split."""
    out = out_dir or run_dir(spark, "encode_corpus")
    encoded = encode_split_rows(fold_rows(spark, tables_dir, fold), vocabulary(spark, tables_dir))
    encoded.write.partitionBy("split").parquet(f"{out}/encoded")
    back = spark.read.parquet(f"{out}/encoded")
    return back.select("id", "split", "text", "label", "input_ids", "attention_mask", "token_type_ids")


def batches_padded_to_longest(spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD, batch_size: int = P.BATCH_SIZE) -> DataFrame:
    """Train rows of one fold in consecutive batches of ``batch_size`` by id, each padded to its longest row."""
    vocab = vocabulary(spark, tables_dir)
    train = fold_rows(spark, tables_dir, fold).where(F.col("split") == "train").select("id", "text")
    tokens = T.tokenize(train, vocab, keep=("id",))
    # Numbering reads its input twice (block sizes, then ranks); the stored
    # tokens keep the tokenizer to one pass.
    cut = stored_copy(tokens.withColumn("ids", T.truncate_ids(F.col("ids"), P.MAX_LENGTH, vocab[T.SEP])))
    # Position of each row by id, numbered without a global sort.
    numbered = add_row_ordinal(cut.withColumn("_all", F.lit(0)), "_all", "id", name="_pos")
    batched = numbered.withColumn("batch_id", (F.col("_pos") / batch_size).cast("int"))
    padded = T.pad_to_longest(batched, "batch_id", "ids", vocab[T.PAD])
    return padded.select("id", "batch_id", "input_ids", "attention_mask")
