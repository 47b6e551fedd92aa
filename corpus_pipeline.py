"""Turn raw documents into training tokens: filter toxic text, deduplicate, decontaminate, redact PII, and tokenise.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
All stages accept empty input, and all but the last preserve the input columns, including any extra ones.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.bpe_merges import load_ranks
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.pii import redact_personal_data
from smeltery.llm.queries import encode_and_decode, read_table, fit_toxicity_model
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.llm.tasks import repartition_if_small
from smeltery.llm.toxicity import drop_toxic
from smeltery.runtime import materialize, scratch_space, get_checkpoint_dir
from smeltery.sources.files import ScratchFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop every document it flags.

    Filtering depends only on the full text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_toxic(repartition_if_small(docs), fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to a single row, keeping the lowest id (nulls last).

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Filtering depends only on the full text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by markers, and measure ``n_chars`` anew. Every row stays, and a null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's ``token_ids``, token count, and digests of the ids and the decoded bytes.

    Null and empty texts have no tokens. The only input column kept is ``doc_id``, even if it is null or duplicated.
    """
    return encode_and_decode(docs, load_ranks())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared checkpoint directory.

    A stage's scratch data and input are deleted once its output is written, so at most two copies exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = None
    for name, stage in STAGES:
        input_dir = output_dir
        output_dir = ScratchFolder(spark, get_checkpoint_dir(spark))
        with scratch_space(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{output_dir.path}/{name}")
        if input_dir:
            input_dir.remove()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), arguments.tables
    ).write.parquet(arguments.output)
