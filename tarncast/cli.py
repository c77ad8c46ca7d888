"""Run a forecasting, verification or ingestion job, a stream, or a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tarncast import plans, settings, streaming
from tarncast.forecasting.standard import InvalidForecast
from tarncast.jobs import readings, site_models, submissions, weather
from tarncast.jobs.backtest import run_backtest
from tarncast.jobs.daily import DailyForecast
from tarncast.jobs.publish import publish_consensus, publish_ensembles
from tarncast.jobs.replay import replay
from tarncast.jobs.state_forecast import forecast_from_state
from tarncast.jobs.verify import Verification
from tarncast.operators.versions import get_readings_as_of
from tarncast.session import build_session
from tarncast.settings import EnsembleDesign, Product
from tarncast.sources import archives, deliveries, files
from tarncast.sources.csv_files import write_csv
from tarncast.sources.inputs import SCHEMAS, Inputs
from tarncast.sources.keyed_table import KeyedTable
from tarncast.streaming.forecasts import LiveForecasts

logger = logging.getLogger("tarncast")

Options = argparse.Namespace
Handler = Callable[[Inputs, Options], None]


def _date_option(default: date | None, help_text: str) -> dict:
    return {
        "type": date.fromisoformat,
        "default": default,
        "metavar": "DATE",
        "help": help_text,
    }


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SCHEMAS)}"
        )
    return table, path


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_digits(text: str) -> int | None:
    return None if text == "all" else int(text)


_TABLE_PATH_OPTION = {
    "type": _parse_table_path,
    "action": "append",
    "default": [],
    "metavar": "TABLE=PATH",
}
_IO_OPTIONS = {
    "--inputs": {
        "metavar": "FOLDER",
        "help": "holds <table>.parquet for each input table",
    },
    "--table": _TABLE_PATH_OPTION
    | {"help": "take a table from other Parquet or CSV files"},
    "--stored": _TABLE_PATH_OPTION
    | {"help": "take a table from one that a job keeps current"},
    "--output": {
        "required": True,
        "metavar": "FOLDER",
        "help": "results go into named folders below it",
    },
}
_SEED_OPTION = {"--seed": {"type": int, "default": settings.DEFAULT_SEED}}
_DESIGN_OPTIONS = _SEED_OPTION | {
    "--members": {"type": int, "default": EnsembleDesign.members},
    "--horizon": {"type": int, "default": EnsembleDesign.horizon, "help": "days ahead"},
    "--weather-members": {"type": int, "default": EnsembleDesign.weather_members},
    "--weather-lag": {
        "type": int,
        "default": EnsembleDesign.weather_lag,
        "help": "age of the weather run in days",
    },
    "--digits": {
        "type": _parse_digits,
        "default": EnsembleDesign.digits,
        "help": "decimals kept of the estimates, or all",
    },
    "--high-radiation": {
        "type": float,
        "default": EnsembleDesign.high_radiation,
        "help": "W/m2 of a bright day",
    },
}
_VARIABLE_OPTION = {
    "--variable": {"default": Product.variable, "help": "the 0/1 variable to forecast"}
}
_PRODUCT_OPTIONS = _VARIABLE_OPTION | {
    "--model-id": {"default": Product.model_id},
    "--project-id": {"default": Product.project_id},
    "--theme": {"default": Product.theme},
}
_TRAINING_START_OPTION = {
    "--training-start": _date_option(settings.TRAINING_START, "first day of training")
}
_CUTOFF_OPTION = {
    "--cutoff": _date_option(settings.BACKTEST_CUTOFF, "first held-out day")
}
_PERIOD_OPTIONS = _CUTOFF_OPTION | {
    "--last-day": _date_option(settings.BACKTEST_END, "end of the backtest period")
}
_RESUME_OPTION = {
    "--resume": {
        "action": "store_true",
        "help": "go on from where an earlier run stopped",
    }
}
_BATCH_OPTION = {
    "--batch": {
        "required": True,
        "help": "names this delivery; a name that was applied before is skipped",
    }
}
_ISSUE_DATE_OPTION = {"--issue-date": _date_option(None, "default: today in UTC")}
_RUN_ISSUE_DATES_OPTION = {
    "--issue-dates": _date_option(None, "default: all with a weather run")
    | {"nargs": "+"}
}

_COMMANDS: dict[str, tuple[Handler, dict]] = {}


def _command(name: str, options: dict) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _from_options[Settings](settings_cls: type[Settings], options: Options) -> Settings:
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def _log_counts(df: DataFrame, column: str, label: str) -> None:
    for value, count in sorted(df.groupBy(column).count().collect()):
        logger.info("%d %s: %s", count, label, value)


def _build_daily_job(inputs: Inputs, options: Options) -> DailyForecast:
    design = _from_options(EnsembleDesign, options)
    product = _from_options(Product, options)
    return DailyForecast(
        inputs, options.output, options.seed, options.training_start, design, product
    )


def _build_verification_job(inputs: Inputs, options: Options) -> Verification:
    product = _from_options(Product, options)
    return Verification(
        inputs,
        options.output,
        cutoff=options.cutoff,
        last_day=options.last_day,
        product=product,
    )


@_command(
    "daily",
    _IO_OPTIONS
    | _ISSUE_DATE_OPTION
    | _TRAINING_START_OPTION
    | _DESIGN_OPTIONS
    | _PRODUCT_OPTIONS,
)
def _daily(inputs: Inputs, options: Options) -> None:
    """Refit every site, then validate and publish the forecast of one issue date."""
    publication = _build_daily_job(inputs, options).run(options.issue_date)
    _log_counts(publication.withheld, "reason", "sites withheld")
    if publication.forecast.isEmpty():
        raise InvalidForecast("every site is withheld, so nothing was published")


@_command(
    "catch-up",
    {"since": _date_option(None, "first issue date")}
    | _IO_OPTIONS
    | _ISSUE_DATE_OPTION
    | _TRAINING_START_OPTION
    | _DESIGN_OPTIONS
    | _PRODUCT_OPTIONS,
)
def _backfill(inputs: Inputs, options: Options) -> None:
    """Publish every daily forecast that is missing, up to the issue date."""
    issue_dates = settings.generate_issue_dates(
        options.since, options.issue_date or datetime.now(UTC).date(), step_days=1
    )
    _build_daily_job(inputs, options).catch_up(issue_dates)


_BACKTEST_OPTIONS = {
    "--issue-dates": _date_option(
        None, "default: weekly from the cutoff to the last day"
    )
    | {"nargs": "+"},
    "--csv": {"action": "store_true", "help": "also write the members as members.csv"},
}


@_command(
    "backtest",
    _IO_OPTIONS
    | _PERIOD_OPTIONS
    | _BACKTEST_OPTIONS
    | _RESUME_OPTION
    | _DESIGN_OPTIONS
    | _VARIABLE_OPTION,
)
def _backtest(inputs: Inputs, options: Options) -> None:
    """Fit once before the cutoff, reissue the ensemble on many dates and save every member."""
    backtest = run_backtest(
        inputs,
        options.output,
        options.cutoff,
        options.issue_dates
        or settings.generate_issue_dates(options.cutoff, options.last_day),
        options.seed,
        resume=options.resume,
        design=_from_options(EnsembleDesign, options),
        variable=options.variable,
    )
    _log_counts(backtest.unfitted_sites, "status", "sites without a fit")
    if options.csv:
        write_csv(backtest.members, f"{options.output}/members.csv")


@_command("replay", _IO_OPTIONS | _SEED_OPTION | _RUN_ISSUE_DATES_OPTION)
def _replay(inputs: Inputs, options: Options) -> None:
    """Replay the daily job on past issue dates, with only the readings known on each, and save models and members."""
    unfitted_df = replay(
        inputs, options.output, options.issue_dates, options.seed
    ).unfitted
    _log_counts(unfitted_df, "status", "sites and issue dates without a fit")


@_command("state-forecast", _IO_OPTIONS | _CUTOFF_OPTION | _RUN_ISSUE_DATES_OPTION)
def _state_forecast(inputs: Inputs, options: Options) -> None:
    """Learn daily transitions between bloom and clear, and forecast from each site's last observed state."""
    skipped_df = forecast_from_state(
        inputs, options.output, options.cutoff, options.issue_dates
    ).skipped
    _log_counts(skipped_df, "reason", "sites and issue dates skipped")


@_command("consensus", _IO_OPTIONS | _PRODUCT_OPTIONS)
def _consensus(inputs: Inputs, options: Options) -> None:
    """Combine all published models into one forecast, weighting each by its historical accuracy at the site."""
    publish_consensus(inputs, options.output, _from_options(Product, options))


@_command(
    "verify-backtest",
    _IO_OPTIONS | _PERIOD_OPTIONS | _RESUME_OPTION | _DESIGN_OPTIONS | _PRODUCT_OPTIONS,
)
def _verify_backtest(inputs: Inputs, options: Options) -> None:
    """Run the weekly backtest and compare its CRPS with the baselines', by date and by horizon."""
    _build_verification_job(inputs, options).of_backtest(
        options.seed, _from_options(EnsembleDesign, options), options.resume
    )


@_command("verify-archive", _IO_OPTIONS | _PERIOD_OPTIONS | _PRODUCT_OPTIONS)
def _verify_archive(inputs: Inputs, options: Options) -> None:
    """Compare the CRPS of saved ensembles with the baselines', by date and by horizon."""
    _build_verification_job(inputs, options).of_archive()


@_command("export-targets", _IO_OPTIONS | _PERIOD_OPTIONS | _PRODUCT_OPTIONS)
def _export_targets(inputs: Inputs, options: Options) -> None:
    """Write the held-out targets, and the keys with conflicting readings, as CSV."""
    _build_verification_job(inputs, options).export_targets()


@_command("publish", _IO_OPTIONS | _PRODUCT_OPTIONS)
def _publish(inputs: Inputs, options: Options) -> None:
    """Publish saved ensembles as standard forecast files."""
    publication = publish_ensembles(
        inputs, options.output, _from_options(Product, options)
    )
    logger.info("%d files withheld", publication.withheld.count())


@_command(
    "fit",
    _IO_OPTIONS
    | _TRAINING_START_OPTION
    | {"--before": _date_option(None, "first day left out")}
    | _VARIABLE_OPTION,
)
def _fit(inputs: Inputs, options: Options) -> None:
    """Fit every site and store the model table."""
    models_df = site_models.store_models(
        inputs, options.output, options.training_start, options.before, options.variable
    )
    _log_counts(models_df, "status", "sites")


@_command("refit", _IO_OPTIONS | _BATCH_OPTION)
def _refit(inputs: Inputs, options: Options) -> None:
    """Merge updates into the stored readings and refit only the affected sites."""
    _log_counts(
        site_models.refit_changed_sites(inputs, options.output, options.batch),
        "status",
        "sites",
    )


@_command("ingest", _IO_OPTIONS)
def _ingest(inputs: Inputs, options: Options) -> None:
    """Parse raw CSV readings and quarantine invalid lines."""
    _log_counts(
        readings.ingest_lines(inputs, options.output).quarantine,
        "status",
        "lines in quarantine",
    )


@_command("merge-updates", _IO_OPTIONS)
def _merge_updates(inputs: Inputs, options: Options) -> None:
    """Merge inserts, updates and deletes into the stored readings table."""
    readings.merge_updates(inputs, options.output)


@_command("record-versions", _IO_OPTIONS)
def _record_versions(inputs: Inputs, options: Options) -> None:
    """Merge the change feed into the stored version history of the readings."""
    readings.record_versions(inputs, options.output)


_AS_OF_OPTIONS = {
    "path": {"help": "the stored reading_history"},
    "moment": {
        "type": _parse_utc_time,
        "help": "such as 2025-12-01T12:00; UTC unless it has an offset",
    },
}


@_command("readings-at", _AS_OF_OPTIONS | {"--output": _IO_OPTIONS["--output"]})
def _readings_as_of(inputs: Inputs, options: Options) -> None:
    """Write a point-in-time snapshot of the readings. The output folder can be used as an input folder."""
    history_df = KeyedTable.open(inputs.spark, options.path).read()
    files.write_table(
        get_readings_as_of(history_df, options.moment),
        f"{options.output}/observations.parquet",
    )


@_command("infer-labels", _IO_OPTIONS)
def _infer_labels(inputs: Inputs, options: Options) -> None:
    """Infer missing bloom labels from chlorophyll, and flag observed labels that conflict with it."""
    _log_counts(readings.infer_labels(inputs, options.output), "status", "labels")


@_command("export-observations", _IO_OPTIONS)
def _export_observations(inputs: Inputs, options: Options) -> None:
    """Write the observations as gzip CSV."""
    readings.export_observations(inputs, options.output)


@_command("check-submissions", _IO_OPTIONS)
def _check_submissions(inputs: Inputs, options: Options) -> None:
    """Validate submitted forecast files against the standard format."""
    _log_counts(
        submissions.check_submissions(inputs, options.output),
        "accepted",
        "files accepted",
    )


@_command("load-submissions", _IO_OPTIONS | _BATCH_OPTION)
def _load_submissions(inputs: Inputs, options: Options) -> None:
    """Load the accepted forecast files into the stored forecast table and quarantine the others."""
    submissions.load_submissions(inputs, options.output, options.batch)


@_command("extract-weather", _IO_OPTIONS | _TRAINING_START_OPTION)
def _extract_weather(inputs: Inputs, options: Options) -> None:
    """Store the historical weather required for training."""
    weather.extract_training_weather(inputs, options.output, options.training_start)


@_command("fill-weather", _IO_OPTIONS)
def _fill_weather(inputs: Inputs, options: Options) -> None:
    """Store historical weather as continuous daily time series, with short gaps filled."""
    _log_counts(weather.store_filled_weather(inputs, options.output), "status", "days")


@_command("refresh-features", _IO_OPTIONS | _BATCH_OPTION)
def _refresh_features(inputs: Inputs, options: Options) -> None:
    """Update the stored daily features from a batch of historical weather."""
    weather.refresh_features(inputs, options.output, options.batch)


_ARCHIVE_WRITERS = {
    "driver_forecast": archives.add_weather_runs,
    "baseline_summaries": archives.add_summaries,
}
_ARCHIVE_OPTIONS = {
    "name": {"choices": [*_ARCHIVE_WRITERS, "member_forecasts"]},
    "--batch": {"help": "names this delivery; by default it is known by its rows"},
}


@_command("archive", _ARCHIVE_OPTIONS | _IO_OPTIONS)
def _archive(inputs: Inputs, options: Options) -> None:
    """Append a delivery of weather or summaries to its archive, or overwrite issue dates in the member archive."""
    df = inputs.read(options.name)
    archive_path = f"{options.output}/{options.name}.parquet"
    if options.name not in _ARCHIVE_WRITERS:
        archives.write_members([df], archive_path)
    elif not _ARCHIVE_WRITERS[options.name](df, archive_path, options.batch):
        logger.info("this delivery is in the archive already")


@_command(
    "audit-archive",
    {
        "path": {"help": "an archive of weather or summaries"},
        "--output": _IO_OPTIONS["--output"],
    },
)
def _audit_archive(inputs: Inputs, options: Options) -> None:
    """Check that an archive contains the files of every delivery in its ledger, and list incomplete write attempts."""
    attempts_df = files.write_and_reload_table(
        deliveries.audit_archive(inputs.spark, options.path),
        f"{options.output}/archive_audit",
    )
    _log_counts(attempts_df, "status", "attempts")
    if corrupt_attempt := attempts_df.filter(
        attempts_df.status == deliveries.DAMAGED
    ).first():
        raise deliveries.CorruptDeliveryError(
            f"{options.path} has damaged deliveries, such as {corrupt_attempt.delivery}"
        )


_STREAM_OPTIONS = {
    "name": {"choices": list(streaming.LIVE_TABLES)},
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
}


@_command("stream", _STREAM_OPTIONS | _IO_OPTIONS)
def _stream(inputs: Inputs, options: Options) -> None:
    """Incrementally update a stored table as new files arrive in an input table."""
    live_table = streaming.LIVE_TABLES[options.name](
        inputs, f"{options.output}/{options.name}"
    )
    live_table.start(options.interval).awaitTermination()


_STREAM_FORECASTS_OPTIONS = {
    "archive": {"help": "the folder that 'archive driver_forecast' adds deliveries to"},
    "--models": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the site fits that 'fit' or 'backtest' stored",
    },
    "--interval": _STREAM_OPTIONS["--interval"],
}


@_command(
    "stream-forecasts",
    _STREAM_FORECASTS_OPTIONS | _IO_OPTIONS | _DESIGN_OPTIONS | _PRODUCT_OPTIONS,
)
def _stream_forecasts(inputs: Inputs, options: Options) -> None:
    """Stream from the weather archive, and publish each site's forecast as soon as its run is complete."""
    design = _from_options(EnsembleDesign, options)
    product = _from_options(Product, options)
    live_forecasts = LiveForecasts(
        options.archive,
        options.models,
        inputs.sites,
        options.output,
        options.seed,
        design,
        product,
    )
    live_forecasts.start(options.interval).awaitTermination()
    _log_counts(live_forecasts.withheld(), "reason", "runs withheld")


@_command(
    "dump",
    {
        "path": {"help": "a table that a job or stream keeps current"},
        "--output": _IO_OPTIONS["--output"],
    },
)
def _dump(inputs: Inputs, options: Options) -> None:
    """Write the current rows of a stored table as plain Parquet."""
    files.write_table(
        KeyedTable.open(inputs.spark, options.path).read(), f"{options.output}/rows"
    )


_QUERY_OPTIONS = {
    "name": {
        "choices": list(plans.get_query_catalogue()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--inputs": _IO_OPTIONS["--inputs"] | {"required": True},
    "--output": {
        "metavar": "FOLDER",
        "help": "write the result as Parquet to <FOLDER>/<NAME> instead of showing it",
    },
    "--issue-date": _date_option(None, "for the queries on the daily forecast"),
    "--cutoff": _date_option(None, "first held-out day, for the queries that have one"),
    "--seed": {"type": int, "help": "for the queries that draw"},
}


@_command("query", _QUERY_OPTIONS)
def _query(inputs: Inputs, options: Options) -> None:
    """Run a ready-made query."""
    query = plans.get_query_catalogue()[options.name]
    query_kwargs = {
        name: value
        for name in ("issue_date", "cutoff", "seed")
        if (value := getattr(options, name)) is not None
    }
    if unsupported_args := sorted(
        query_kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{options.name} does not depend on {' or '.join(unsupported_args)}"
        )
    result_df = query(inputs.spark, options.inputs, **query_kwargs)
    if options.output:
        files.write_table(result_df, f"{options.output}/{options.name}")
    else:
        result_df.show(truncate=False)


def _open_inputs(options: Options) -> Inputs:
    spark = build_session(options.master)
    stored_tables = {
        table: KeyedTable.open(spark, path).read() for table, path in options.stored
    }
    return Inputs(spark, options.inputs, **(dict(options.table) | stored_tables))


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser(prog="tarncast", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.set_defaults(inputs=None, table=[], stored=[])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a forecast could not be published or an archive is corrupt."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.handler(_open_inputs(options), options)
    except (InvalidForecast, deliveries.CorruptDeliveryError) as error:
        logger.error("%s", error)
        return 1
    return 0
