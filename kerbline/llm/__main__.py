"""Command-line entry point for the corpus jobs: ``python -m kerbline.llm``."""

from kerbline.cli import build_parser, main
from kerbline.llm import jobs

JOBS_BY_STAGE = {
    "Judge": (
        jobs.score_documents,
        jobs.toxic_documents,
        jobs.contaminated_documents,
        jobs.file_licences,
    ),
    "Deduplicate": (
        jobs.deduplicate_lines,
        jobs.near_duplicate_documents,
        jobs.near_duplicate_embeddings,
    ),
    "Prepare": (
        jobs.pseudonymize_documents,
        jobs.pack_documents,
        jobs.training_sequences,
        jobs.export_token_files,
    ),
}

if __name__ == "__main__":
    main(parser=build_parser(JOBS_BY_STAGE, "kerbline.llm"))
