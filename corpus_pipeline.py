"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last preserve the
schema of ``documents``, including any extra columns. Texts are never truncated, and empty input produces empty
output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from kithgraph.llm.decontamination import drop_contaminated
from kithgraph.llm.jaccard_join import SimilarityThreshold, drop_near_duplicates
from kithgraph.llm.language_id import LanguageModel
from kithgraph.llm.mixing import mix_documents
from kithgraph.llm.queries import HELD_OUT, MIX, PIECE_TOKENIZER, load, write_and_digest
from kithgraph.llm.runtime.tasks import read_tokenizer
from kithgraph.runtime import files
from kithgraph.runtime.scratch import new_workspace, scratch_scope
from kithgraph.session import build_session
from kithgraph.sources.sinks import FolderSink

logger = logging.getLogger(__name__)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no language matches at least half of the words.

    Null and empty texts are therefore dropped. Rows with a null ``lang`` are excluded from training but still
    classified. With no labelled training rows, every row is dropped. Duplicate rows are kept or dropped together.
    """
    model = LanguageModel.fit(
        docs.filter(f"NOT {HELD_OUT}"), read_tokenizer(PIECE_TOKENIZER)
    )
    return model.keep_identified(docs, min_share=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by a Jaccard similarity of at least 0.8 over 5-word shingles.

    The smallest id is kept (nulls last), and duplicate rows are reduced to one. Texts without words match nothing and
    are all kept.
    """
    return drop_near_duplicates(docs, SimilarityThreshold(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, null and empty items match nothing, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet each source's budget.

    Documents are never truncated, because each will be followed by an EOS token. A null source is treated as a separate
    source, texts without words are dropped, and duplicate rows are counted individually.
    """
    return mix_documents(docs, MIX, whole_documents=True)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory, and return the location and checksum of each document.

    A null or empty text is written as just the EOS token. Duplicate rows are all written, and null ids sort last.
    """
    path = new_workspace(spark, "tokens")
    logger.info("writing token files to %s", path)
    return write_and_digest(docs, path)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``workspace`` and reading it back for the next stage.

    ``workspace`` defaults to a new directory under the shared directory. Pass the workspace of an interrupted run to
    resume after its last completed stage; the input must not have changed since.
    """
    sink = FolderSink(workspace or new_workspace(spark, "corpus"))
    docs = load(spark, sf_dir, "documents")
    marker_path = f"{sink}/_input"
    if not files.exists(spark, marker_path):
        files.write_text(spark, marker_path, sf_dir)
    if (recorded_input_dir := files.read_text(spark, marker_path)) != sf_dir:
        raise ValueError(f"{sink} holds the results for {recorded_input_dir}")
    sink.recover(spark)
    for name, stage in STAGES:
        if not files.exists(spark, f"{sink}/{name}"):
            logger.info("writing stage %s to %s", name, sink)
            with scratch_scope(spark):
                sink.replace({name: stage(spark, docs, sf_dir)})
        docs = sink.read(spark, name)
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line, and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "--workspace",
        help="folder for the results of the stages; give the same one to resume",
    )
    options = parser.parse_args()
    logging.basicConfig()
    logger.setLevel(logging.INFO)
    result_df = run(build_session("corpus pipeline"), options.folder, options.workspace)
    print(
        "{} documents, {} tokens".format(
            *result_df.selectExpr("count(1)", "coalesce(sum(n_tokens), 0)").first()
        )
    )


if __name__ == "__main__":
    main()
