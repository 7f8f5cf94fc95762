"""Command line: run the lake or warehouse jobs, or any report, over a folder of input tables.

    python -m encore lake --tables ROOT --output OUT
    python -m encore warehouse --tables ROOT --database music [--location PATH]
    python -m encore query daily_active_users --tables ROOT [--output PATH]
    python -m encore list

Under ``spark-submit`` the cluster's master and settings are kept; set
``spark.checkpoint.dir`` to a shared folder there.
"""

from __future__ import annotations

import argparse
import sys

from encore.plans import (anonymous, artists, ingest, journeys, lake, matching, merges, playback, reports, scores,
                          similarity, warehouse)
from encore.session import build_session
from encore.sources import tables

REPORTS = {
    f.__name__: f for f in [
        lake.lake_songplays, lake.lake_songs, lake.lake_artists, lake.lake_users, lake.lake_time,
        lake.calendar_parts, lake.play_start_times, lake.plays_matched_by_title,
        lake.surrogate_play_ids, lake.rebuild_month_partitions,
        warehouse.warehouse_songplays, warehouse.warehouse_users, warehouse.warehouse_songs,
        warehouse.warehouse_artists, warehouse.warehouse_time, warehouse.warehouse_time_distinct,
        warehouse.play_key, warehouse.plays_matched_exact, warehouse.conform_staging_types,
        warehouse.star_quality_report, warehouse.check_not_empty, warehouse.check_not_null,
        warehouse.check_primary_key, warehouse.hourly_window_loads,
        reports.weekday_hour_plays, reports.plays_per_hour, reports.level_mix_by_month,
        reports.listening_time_per_user_month, reports.plays_by_state, reports.plays_by_platform,
        reports.plays_by_release_decade, reports.session_summary, reports.user_activity_summary,
        reports.heavy_repeat_listens, reports.new_vs_returning_users, reports.daily_active_users,
        reports.weekly_retention_cohorts, reports.top_songs_per_day, reports.top_artists,
        reports.late_event_report, reports.replayed_event_report,
        reports.catalogue_duplicate_report, reports.artists_canonical,
        reports.daily_active_users_approx, reports.artist_listeners_approx,
        reports.song_play_quantiles_approx, reports.session_length_quantiles_approx,
        reports.session_end_reasons, artists.artist_royalty_shares,
        artists.artist_play_share_by_state, artists.catalogue_coverage_by_artist,
        playback.peak_concurrent_plays, playback.shared_accounts, playback.song_feedback,
        anonymous.anonymous_plays, journeys.sessions_by_gap, journeys.level_changes, journeys.users_level_history,
        journeys.next_song_transitions, matching.song_match_rate, matching.profile_match_diff,
        matching.plays_matched_normalized, matching.unmatched_song_titles,
        ingest.quarantine_bad_lines, ingest.ingest_reconciliation, ingest.check_text_length,
        ingest.scan_song_json, ingest.scan_log_json, ingest.landed_schema_drift, merges.upsert_songs,
        merges.upsert_users_latest, similarity.similar_songs_by_listeners,
        similarity.artist_name_clusters, scores.churn_risk, scores.upgrade_propensity,
        scores.song_recommendations,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    p_lake = sub.add_parser("lake", help="rebuild the five lake datasets")
    p_lake.add_argument("--tables", required=True)
    p_lake.add_argument("--output", required=True)
    p_wh = sub.add_parser("warehouse", help="one warehouse run into a catalog database")
    p_wh.add_argument("--tables", required=True)
    p_wh.add_argument("--database", required=True)
    p_wh.add_argument("--location", default=None)
    p_q = sub.add_parser("query", help="run one report")
    p_q.add_argument("name", choices=sorted(REPORTS))
    p_q.add_argument("--tables", required=True)
    p_q.add_argument("--output", default=None, help="write Parquet here instead of printing")
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS):
            print(f"{name}: {(REPORTS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(args.master, "encore", shuffle_partitions=None)
    if args.command == "lake":
        result = lake.run_lake(spark, tables.song_records(spark, args.tables),
                               tables.listen_events(spark, args.tables), args.output)
    elif args.command == "warehouse":
        result = warehouse.run_warehouse(spark, tables.song_records(spark, args.tables),
                                         tables.listen_events(spark, args.tables),
                                         args.database, args.location)
    else:
        result = REPORTS[args.name](spark, args.tables)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
            return 0
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
