"""Command-line entry: run one job over a folder of tables and store or show its rows.

    spark-submit --py-files tessera.zip -m tessera answers_per_question /data/qa --output /data/out/counts
    python -m tessera pending_inputs /data/qa

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the
cluster defaults provide.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import backlog, changes, community, deliveries, exports, incremental, landing, qa, routing, users
from tessera.sinks.csv import write_csv

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "clean_questions": qa.clean_questions,
    "clean_answers": qa.clean_answers,
    "sentinel_to_null": qa.sentinel_to_null,
    "answers_per_question": qa.answers_per_question,
    "answer_count_matches": qa.answer_count_matches,
    "preview_answer_counts": qa.preview_answer_counts,
    "question_answer_join": qa.question_answer_join,
    "unanswered_questions": qa.unanswered_questions,
    "orphan_answers": qa.orphan_answers,
    "answer_count_histogram": qa.answer_count_histogram,
    "most_answered_questions": qa.most_answered_questions,
    "approx_answer_count_quantiles": qa.approx_answer_count_quantiles,
    "approx_distinct_answerers": qa.approx_distinct_answerers,
    "answers_per_owner": qa.answers_per_owner,
    "duplicate_question_ids": qa.duplicate_question_ids,
    "duplicate_answer_ids": qa.duplicate_answer_ids,
    "answers_before_question": qa.answers_before_question,
    "late_answers": qa.late_answers,
    "first_answer_latency": qa.first_answer_latency,
    "answer_latency_by_month": qa.answer_latency_by_month,
    "owner_activity": qa.owner_activity,
    "answer_counts_by_month": qa.answer_counts_by_month,
    "date_parse_failures": qa.date_parse_failures,
    "question_weekday": qa.question_weekday,
    "answer_counts_by_weekday": qa.answer_counts_by_weekday,
    "flatten_user_payloads": users.flatten_user_payloads,
    "payload_json_parse": users.payload_json_parse,
    "payload_all_records": users.payload_all_records,
    "user_not_null_check": users.user_not_null_check,
    "user_key_check": users.user_key_check,
    "email_case_collisions": users.email_case_collisions,
    "country_spellings": users.country_spellings,
    "user_ingest": users.user_ingest,
    "unify_user_countries": users.unify_user_countries,
    "upsert_users": users.upsert_users,
    "user_ingest_quarantine": users.user_ingest_quarantine,
    "stage_users_csv": users.stage_users_csv,
    "api_fetch_users": users.api_fetch_users,
    "source_availability": users.source_availability,
    "route_runs_by_weekday": routing.route_runs_by_weekday,
    "route_runs_by_value": routing.route_runs_by_value,
    "weekday_branch_runs": routing.weekday_branch_runs,
    "xcom_branch_runs": routing.xcom_branch_runs,
    "scalar_handoff": routing.scalar_handoff,
    "merge_branches": routing.merge_branches,
    "backfill_ranges": routing.backfill_ranges,
    "download_status_check": landing.download_status_check,
    "pending_inputs": landing.pending_inputs,
    "manifest_batch_status": landing.manifest_batch_status,
    "refresh_batch_history": landing.refresh_batch_history,
    "refresh_run_report": landing.refresh_run_report,
    "landed_file_digests": landing.landed_file_digests,
    "unanswered_rate_by_month": backlog.unanswered_rate_by_month,
    "best_answer_per_question": backlog.best_answer_per_question,
    "open_questions_by_month": backlog.open_questions_by_month,
    "answer_waiting_curve": backlog.answer_waiting_curve,
    "author_influence": community.author_influence,
    "author_retention": community.author_retention,
    "related_answered_questions": community.related_answered_questions,
    "question_change_log": changes.question_change_log,
    "corpus_drift_by_source": deliveries.corpus_drift_by_source,
    "zip_member_extract": landing.zip_member_extract,
    "landed_questions_rows": landing.landed_questions_rows,
    "landed_answers_rows": landing.landed_answers_rows,
    "fetch_qa_inputs": landing.fetch_qa_inputs,
    "single_file_export": exports.single_file_export,
    "import_output_collection": exports.import_output_collection,
    "qa_refresh": exports.qa_refresh,
    "refresh_answer_store": exports.refresh_answer_store,
    "streaming_weekday_routing": incremental.streaming_weekday_routing,
    "incremental_user_ingest": incremental.incremental_user_ingest,
    "streaming_answers_per_question": incremental.streaming_answers_per_question,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description="Run one job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="store the rows here (replacing earlier output) instead of showing them")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    rows = JOBS[args.job](spark, args.folder)
    if args.output is None:
        rows.show(20, truncate=False)
    elif args.format == "csv":
        write_csv(rows, args.output)
    else:
        rows.write.mode("overwrite").format(args.format).save(args.output)
