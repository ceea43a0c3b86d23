"""Command-line entry point for the corpus jobs."""

from lakelearn.cli import main
from lakelearn.llm import jobs

JOBS = (
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.embedding_duplicates,
    jobs.quality_scores,
    jobs.license_scan,
    jobs.personal_data,
    jobs.source_mixture,
    jobs.packed_sequences,
    jobs.balanced_shards,
    jobs.warc_round_trip,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
