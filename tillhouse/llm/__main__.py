"""Command-line interface for corpus jobs: `python -m tillhouse.llm JOB --data DIR [options]`."""

from tillhouse.cli import main
from tillhouse.llm import jobs

JOBS = (
    jobs.archive_pages,
    jobs.document_languages,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.nearest_embeddings,
    jobs.packed_sequences,
    jobs.quality_scores,
    jobs.repeated_passages,
    jobs.token_round_trip,
    jobs.url_verdicts,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
