"""Command line: run the pipeline stages over a folder of tables.

    spark-submit --py-files loanscope.zip -m loanscope --data-dir /data/lending \\
        --workdir /shared/runs/2022-01 --stages build,train,score

Stages always run in the order build, train, load, score; a stage whose output in
``--workdir`` is current is skipped unless ``--force``.

With a feature profile, features, a label, a scoring input or an output of its own, the
whole job runs under these settings:

    spark-submit ... -m loanscope --data-dir /data/lending --workdir /shared/runs/2022-01 \\
        --profile clamped --features age,flag_own_car,amt_income_total \\
        --scoring-input /data/new_loans.parquet --output /shared/scores
"""

from __future__ import annotations

import argparse

from loanscope.operators.features import PROFILES
from loanscope.plans.runs import Settings, run
from loanscope.plans.scoring import end_to_end
from loanscope.session import build_session
from loanscope.sources.tables import read_feature_file, table_path

STAGES = ("build", "train", "load", "score")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loanscope", description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True, help="folder holding the Parquet tables")
    parser.add_argument("--workdir", required=True,
                        help="shared folder for the feature table, model and predictions")
    parser.add_argument("--stages", default=",".join(STAGES),
                        help="comma-separated subset of " + ", ".join(STAGES))
    parser.add_argument("--force", action="store_true", help="rebuild existing outputs")
    parser.add_argument("--as-of", default="2022-01-01",
                        help="valuation date of ages and tenures; 'today' for the current date")
    parser.add_argument("--most-rows", type=int, help="rows that the forest is fitted on, at most; bounds the model's size")
    parser.add_argument("--profile", choices=PROFILES, help="how dirty dates and histories are read")
    parser.add_argument("--features", help="comma-separated features in the model's order; loan columns are allowed")
    parser.add_argument("--label", help="the loan column to predict")
    parser.add_argument("--scoring-input", help="Parquet rows to score, with id, the features and the label")
    parser.add_argument("--output", help="where the scored rows go instead of the working folder")
    args = parser.parse_args(argv)
    stages = {s.strip() for s in args.stages.split(",") if s.strip()}
    unknown = stages - set(STAGES)
    if unknown:
        parser.error(f"unknown stages: {sorted(unknown)}")
    as_of = None if args.as_of == "today" else args.as_of
    own = {"profile": args.profile, "label": args.label, "features": args.features and tuple(args.features.split(","))}
    own = {name: value for name, value in own.items() if value}
    spark = build_session()
    if own or args.scoring_input or args.output:
        if stages != set(STAGES):
            parser.error("settings of its own are for the whole job: leave out --stages")
        rows = (spark.read.parquet(args.scoring_input) if args.scoring_input
                else read_feature_file(spark, table_path(args.data_dir, "feature_rows")))
        scored = run(spark, args.data_dir, Settings(as_of=as_of, **own), rows, args.workdir, args.output, args.force, args.most_rows)
    else:
        scored = end_to_end(spark, args.data_dir, build="build" in stages, train="train" in stages,
                            load="load" in stages, score="score" in stages, workdir=args.workdir,
                            force=args.force, as_of=as_of, most_rows=args.most_rows)
    if scored is not None:
        print(f"scored {scored.count()} rows into {args.output or args.workdir}")


if __name__ == "__main__":
    main()
