"""Command-line runner for the batch jobs.

    python -m forkcast refresh --reviewers R --venues V --reviews W \\
        --ratings RATINGS --searches SEARCHES --out OUT
    python -m forkcast curate --reviewers R --venues V --reviews W --out OUT
    python -m forkcast ingest-ratings --files RATINGS --table TABLE
    python -m forkcast ingest-searches --files SEARCHES --table TABLE
    python -m forkcast query NAME --tables TABLES --out OUT [--model MODEL] [--reviews REVIEWS] [--zip ZIP] [--blocks N]

``query`` runs one table query (for example ``top_rated_all_zips``) over a
folder of Parquet input tables and writes its result as Parquet. Queries that
serve the rating model take ``--model``, the folder of a saved model; queries
of one postal code take ``--zip`` and ``--reviews``, a curated review table
stored by postal code. ``--blocks``, also of ``refresh``, is the number of tasks
that train the rating model together; raise it for larger clusters. The
session comes from ``spark-submit``/the environment; shared scratch space is
the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from forkcast.operators.training import BLOCKS
from forkcast.plans import curation, lists, model, outcomes, pipeline, reports, serving, storage, submissions
from forkcast.session import build_session

TABLE_QUERIES = {
    name: getattr(module, name)
    for module, names in (
        (curation, ("active_reviewers", "clean_reviews", "restaurants", "review_master", "curation_audit",
                    "key_hash_collisions", "review_votes", "reviewer_engagement", "review_numeric_ids")),
        (lists, ("top_rated_in_zip", "cuisine_ratings_in_zip", "best_cuisine_in_zip", "best_cuisine_top_restaurants",
                 "restaurant_avg_stars", "first_search", "top_rated_per_search", "top_rated_all_zips",
                 "cuisine_ratings_all_zips", "best_cuisine_per_zip", "best_cuisine_lists_per_search",
                 "approx_distinct_by_cuisine", "restaurant_keywords", "friend_favourites", "fill_short_zip_lists")),
        (submissions, ("validate_rating_submissions", "training_ratings", "submission_rejects_by_reason",
                       "daily_submission_counts", "late_submission_report", "submission_key_check",
                       "reviewer_rating_profile", "search_rejects_by_reason")),
        (model, ("factor_scores", "factor_mse", "factor_top_n", "recommend_first_search", "recommend_per_search",
                 "recommend_in_search_zip", "recommend_all_reviewers", "train_and_evaluate_model",
                 "als_recommendations", "als_holdout_error", "model_save_load", "serve_trained_model",
                 "similar_restaurants", "recommend_new_raters", "recommendation_hit_rate", "tune_rating_model")),
        (outcomes, ("ratings_after_search", "retraining_gain")),
        (serving, ("serve_search_lists",)),
        (reports, ("map_points", "map_viewport", "rating_color_scale", "report_measures", "report_city_filter",
                   "recommendation_map_report", "recommendations_csv_roundtrip", "profit_ratio", "product_groups",
                   "profit_bins", "top_customers", "top_customer_rows", "geo_drill_rollup", "product_drill_rollup",
                   "sales_by_year", "manufacturer_profit_ratio")),
        (storage, ("master_text_export", "master_by_zip_layout")),
    )
    for name in names
}


QUERY_OPTIONS = {"model": "model_path", "reviews": "reviews_path", "zip": "zip_code", "blocks": "blocks"}


def _raw(args) -> pipeline.RawFiles:
    return pipeline.RawFiles(args.reviewers, args.venues, args.reviews, args.ratings, args.searches)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="forkcast")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "curate"):
        p = sub.add_parser(name)
        for flag in ("reviewers", "venues", "reviews", "out"):
            p.add_argument(f"--{flag}", required=True)
        p.add_argument("--ratings", required=name == "refresh")
        p.add_argument("--searches", required=name == "refresh")
        if name == "refresh":
            p.add_argument("--blocks", type=int, default=BLOCKS)
    for name in ("ingest-ratings", "ingest-searches"):
        p = sub.add_parser(name)
        p.add_argument("--files", required=True)
        p.add_argument("--table", required=True)
    p = sub.add_parser("query")
    p.add_argument("name", choices=sorted(TABLE_QUERIES))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    for flag, option in QUERY_OPTIONS.items():
        p.add_argument(f"--{flag}", dest=option, type=int if flag == "blocks" else str)
    args = parser.parse_args(argv)
    if args.command == "query":
        options = {name: getattr(args, name) for name in QUERY_OPTIONS.values() if getattr(args, name) is not None}
        unknown = options.keys() - inspect.signature(TABLE_QUERIES[args.name]).parameters.keys()
        if unknown:
            parser.error(f"{args.name} does not take {', '.join(sorted(unknown))}")

    spark = build_session(f"forkcast-{args.command}")
    if args.command == "refresh":
        pipeline.full_refresh(spark, _raw(args), args.out, args.blocks).show(truncate=False)
    elif args.command == "curate":
        pipeline.curate(spark, _raw(args), args.out, text_handoff=True)
    elif args.command == "ingest-ratings":
        pipeline.ingest_ratings(spark, args.files, args.table)
    elif args.command == "ingest-searches":
        pipeline.ingest_searches(spark, args.files, args.table)
    else:
        TABLE_QUERIES[args.name](spark, args.tables, **options).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
