"""Jobs must produce the same output despite repeated shuffle file loss."""

import corpus_pipeline
from tests.llm.corpus import pages, generate_text
from tests.support import collect_rows, run_with_shuffle_loss
from uptally.llm.archives import write_archives


def test_pipeline_output_is_unchanged_after_shuffle_loss(spark, data_dir):
    def run_pipeline() -> list:
        return collect_rows(corpus_pipeline.run(spark, data_dir))

    assert run_with_shuffle_loss(spark, run_pipeline) == run_pipeline() != []


def test_archive_files_are_unchanged_after_shuffle_loss(spark, tmp_path):
    pages_df = pages(
        spark,
        [
            (n, f"https://example.org/{n}", generate_text(n % 40, 300))
            for n in range(120)
        ],
    ).repartition(3)

    def write_and_collect_manifest(name: str) -> list:
        return collect_rows(
            write_archives(
                pages_df, f"{tmp_path}/{name}", file_bytes=10_000, shard_bytes=50_000
            )
        )

    assert (
        run_with_shuffle_loss(spark, lambda: write_and_collect_manifest("disturbed"))
        == write_and_collect_manifest("calm")
        != []
    )
