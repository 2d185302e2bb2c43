"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Sequence

from forecourt import schemas
from forecourt.axes import AXES, REGULAR, ROW_AXES, Axis, get_axis_by_name
from forecourt.errors import InputError
from forecourt.operators.eligibility import EligibilityRule
from forecourt.operators.forest import Forest
from forecourt.operators.forest_fit import ForestSettings
from forecourt.operators.segments import RandomStarts
from forecourt.operators.training import TrainingSettings
from forecourt.plans import monthly
from forecourt.plans.archive import ApprovalArchive
from forecourt.plans.share_history import ShareHistory
from forecourt.plans.station_master import StationMaster
from forecourt.plans.training import ensure_models, train_models, build_training_summary
from forecourt.plans.usage_window import OVERLAP, UsageWindow
from forecourt.plans.validation import log_shape, validate_usage
from forecourt.queries.catalog import discover_queries
from forecourt.sources.csv_export import TRAINING_LAYOUT
from forecourt.sources.locations import LocationResolver
from forecourt.sources.models import ModelStore, read_forests
from forecourt.streaming.aggregates import DistrictPrices, UsageCounters
from forecourt.streaming.centres import SegmentRefresh
from forecourt.streaming.feeds import read_file_stream
from forecourt.streaming.ingest import ApprovalIngest
from forecourt.streaming.newly_eligible import EligibilityTracker
from forecourt.streaming.scoring import LoyalShare, UsageScoring

# Maps each streaming job name to its job class and input schema.
STREAMS = {
    "ingest": (ApprovalIngest, schemas.APPROVALS),
    "counters": (UsageCounters, schemas.APPROVALS),
    "prices": (DistrictPrices, schemas.APPROVALS),
    "newly-eligible": (EligibilityTracker, schemas.APPROVALS),
    "scores": (UsageScoring, schemas.USAGE),
    "loyal-share": (LoyalShare, schemas.USAGE),
    "centres": (SegmentRefresh, schemas.USAGE),
}


def train(args: Namespace, at: LocationResolver) -> None:
    """Cluster customers, then fit, evaluate and save a random forest for each axis."""
    store = ModelStore(at.spark, args.models)
    axes = [get_axis_by_name(name) for name in dict.fromkeys(args.axis)] or AXES
    settings = TrainingSettings(
        _build_eligibility_rule(args),
        args.loyalty_form,
        forest=ForestSettings(seed=args.seed),
        cutoff=args.cutoff,
        starts=RandomStarts(args.starts, args.seed) if args.start == "random" else None,
    )
    usage_df = at.usage(args.usage, TRAINING_LAYOUT)
    shape = log_shape(usage_df, args.usage, n_dropped=len(schemas.UNUSED_IN_TRAINING))
    training_result = train_models(
        usage_df, store, args.month, axes, settings, {"input": shape}
    )
    build_training_summary(training_result, store, args.month).show()


def report(args: Namespace, at: LocationResolver) -> None:
    """Classify customers and overwrite the station report."""
    usage_df = at.usage(args.usage)
    stations_df = at.stations(args.stations)
    version = args.version or args.month
    rule = _build_eligibility_rule(args)
    if args.train_missing:
        store = ModelStore(at.spark, _require_option(args, "models"))
        ensure_models(
            usage_df, store, version, TrainingSettings(rule, cutoff=args.cutoff)
        )
    forests = _load_forests(args, at, version)
    target = at.target(args.output)
    report_df = monthly.publish_report(
        usage_df, stations_df, forests, args.month, target, rule, args.cutoff
    )
    log_shape(report_df, args.output)


def score(args: Namespace, at: LocationResolver) -> None:
    """Score all eligible customers and overwrite the customer types table."""
    usage_df = at.usage(args.usage)
    forests = _load_forests(args, at)
    log_shape(
        monthly.publish_customer_types(usage_df, forests, at.target(args.output)),
        args.output,
    )


def validate(args: Namespace, at: LocationResolver) -> None:
    """Split usage into valid rows and quarantined rows with their rejection reasons."""
    clean_target = at.target(args.clean)
    quarantine_target = at.target(args.quarantine)
    log_shape(
        validate_usage(at.usage(args.usage), clean_target, quarantine_target),
        args.quarantine,
    )


def archive(args: Namespace, at: LocationResolver) -> None:
    """Add payments to the archive, partitioned by month."""
    ApprovalArchive(at.spark, args.folder).write(at.read(args.approvals))


def usage(args: Namespace, at: LocationResolver) -> None:
    """Aggregate six months of payments and overwrite the usage table."""
    if args.archive:
        approvals_df = ApprovalArchive(at.spark, args.archive).read_window(args.month)
    else:
        approvals_df = at.read(args.approvals, schemas.APPROVALS)
    stations_df = at.stations(args.stations)
    target = at.target(args.output)
    log_shape(
        monthly.publish_usage(approvals_df, stations_df, args.month, target),
        args.output,
    )


def roll(args: Namespace, at: LocationResolver) -> None:
    """Advance the rolling six-month totals by one month, or initialise them on the first run."""
    window = UsageWindow(at.spark, args.folder, None if args.any_order else OVERLAP)
    update_window = window.roll if window.exists() else window.start
    update_window(at.read(args.approvals, schemas.APPROVALS), args.month)
    at.target(args.output).replace(window.read(args.month))


def master(args: Namespace, at: LocationResolver) -> None:
    """Merge changes into the station master, initialising it from --stations on the first run."""
    station_master = StationMaster(at.spark, args.folder)
    if not station_master.exists():
        station_master.start(at.stations(_require_option(args, "stations")))
    station_master.apply(at.read(args.changes))
    at.target(args.output).replace(station_master.read())


def history(args: Namespace, at: LocationResolver) -> None:
    """Add or overwrite months in the stations' customer mix history."""
    approvals_df = at.read(args.approvals, schemas.APPROVALS)
    stations_df = at.stations(args.stations)
    share_history = ShareHistory(at.spark, args.folder)
    share_history.publish(
        approvals_df, stations_df, _load_forests(args, at), args.months
    )


def stream(args: Namespace, at: LocationResolver) -> None:
    """Run a streaming job on Parquet files arriving in an input directory."""
    job_cls, schema = STREAMS[args.job]
    job_args = []
    if job_cls is DistrictPrices:
        job_args = [at.stations(_require_option(args, "stations"))]
    elif job_cls is UsageScoring:
        job_args = [_load_forests(args, at, axes=ROW_AXES)]
    elif job_cls is LoyalShare:
        job_args = _load_forests(args, at, axes=[REGULAR])
    stream_df = read_file_stream(at.spark, args.input, schema, args.files_per_batch)
    job_cls(at.spark, args.folder, *job_args).start(
        stream_df, args.every
    ).awaitTermination()


def query(args: Namespace, at: LocationResolver) -> None:
    """Run a predefined query on a directory of input tables."""
    result_df = discover_queries()[args.name](at.spark, args.data_dir)
    if args.output:
        log_shape(at.target(args.output).replace(result_df), args.output)
    else:
        result_df.show(truncate=False)


def _load_forests(
    args: Namespace,
    at: LocationResolver,
    version: str | None = None,
    axes: Sequence[Axis] = AXES,
) -> list[Forest]:
    version = version or _require_option(args, "version")
    if args.trees:
        return read_forests(at.read(args.trees), version, axes)
    return ModelStore(at.spark, _require_option(args, "models")).load(version, axes)


def _build_eligibility_rule(args: Namespace) -> EligibilityRule:
    return EligibilityRule(args.min_visits, args.min_fill, args.max_fill)


def _require_option(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise InputError(f"this run needs --{option}")
    return getattr(args, option)
