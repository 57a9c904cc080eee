"""Command-line interface with one subcommand per job and one for the built-in queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession

from fairstream.functions.hashing import LARGE_PRIME, SMALL_PRIME, SketchSpec
from fairstream.jobs.clustering import Report, audit_point_files, compare_on_point_files
from fairstream.jobs.corpus import describe_corpus
from fairstream.jobs.labelling import label_point_files, train_on_point_files
from fairstream.plans import audits, frequencies, point_data, streams, training, words
from fairstream.sources.filesystem import new_scratch_path
from fairstream.sources.point_files import load_points
from fairstream.sources.storage import load_table, publish
from fairstream.sources.streams import (
    stream_item_files,
    stream_item_socket,
    stream_parquet,
)
from fairstream.sources.synthetic import MINORITY_PERCENT, generate_point_files
from fairstream.sources.tables import SCHEMAS
from fairstream.sources.text_files import load_documents
from fairstream.streaming import threshold

# Number of rows to print as a preview. Tables are always saved in full.
PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fairstream").getOrCreate()
    try:
        args.run(spark, args)
    except FileNotFoundError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="fairstream")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    audit = add_command("audit", _audit)
    compare = add_command("compare", _compare)
    train = add_command("train", _train)
    label = add_command("label", _label)
    for cmd in (audit, compare, train, label):
        cmd.add_argument("path", help="a file or folder of lines like x1,...,xd,label")
    for cmd in (train, label):
        cmd.add_argument("model", help="the folder of the model")
    label.add_argument("folder", help="where to publish the labelled points")
    for cmd in (audit, compare):
        cmd.add_argument(
            "partitions",
            metavar="L",
            type=_int_at_least(1),
            nargs="?",
            help="partitions",
        )
    for cmd in (audit, compare, train):
        cmd.add_argument("k", metavar="K", type=_int_at_least(1), help="clusters")
        cmd.add_argument(
            "steps", metavar="M", type=_int_at_least(0), help="training steps"
        )
        cmd.add_argument(
            "--dim", type=_int_at_least(1), help="coordinates; inferred by default"
        )

    generate = add_command("generate", _generate)
    generate.add_argument("n", metavar="N", type=_int_at_least(1), help="points")
    generate.add_argument("k", metavar="K", type=_int_at_least(2), help="clusters")
    generate.add_argument("folder", help="where to publish the CSV files")
    generate.add_argument("--minority-percent", type=_percent, default=MINORITY_PERCENT)

    heavy_hitters = add_command("heavy-hitters", _heavy_hitters)
    distinct = add_command("distinct", _distinct)
    for cmd in (heavy_hitters, distinct):
        cmd.add_argument("source", help="tcp://HOST:PORT, or a file or folder")
        cmd.add_argument(
            "threshold", metavar="T", type=_int_at_least(1), help="items to take in"
        )
        cmd.add_argument("--format", choices=["text", "parquet"], default="text")
        cmd.add_argument(
            "--feeds", nargs="+", help="read only these Parquet feeds, and stop early"
        )
        cmd.add_argument("--files-per-batch", type=_int_at_least(1))
        cmd.add_argument("--state", help="the job's folder; name it again to resume")
        cmd.add_argument("--interval", help="keep polling for input, as in '5 seconds'")
        cmd.add_argument(
            "--timeout", type=float, help="seconds after which to report and stop"
        )
    heavy_hitters.add_argument(
        "depth", metavar="D", type=_int_at_least(1), help="sketch rows"
    )
    heavy_hitters.add_argument(
        "width", metavar="W", type=_int_at_least(1), help="cells per row"
    )
    heavy_hitters.add_argument(
        "k", metavar="K", type=_int_at_least(1), help="heavy hitters"
    )
    heavy_hitters.add_argument(
        "--prime", type=int, choices=[SMALL_PRIME, LARGE_PRIME], default=SMALL_PRIME
    )

    for cmd in (audit, compare, train, generate, heavy_hitters):
        cmd.add_argument("--seed", type=_int_at_least(0), default=0)

    corpus = add_command("words", _words)
    corpus.add_argument(
        "partitions", metavar="K", type=_int_at_least(1), help="partitions"
    )
    corpus.add_argument("path", help="a file or folder with one document per line")

    points = add_command("load-points", _load_points)
    documents = add_command("load-text", _load_text)
    for cmd in (points, documents):
        cmd.add_argument("path", help="a text file or a folder of them")
        cmd.add_argument("folder", help="where to publish the table")
    points.add_argument(
        "--dim", type=_int_at_least(1), help="coordinates; inferred by default"
    )
    documents.add_argument("--partitions", type=_int_at_least(1))

    query = add_command("query", _query)
    query.add_argument("name", metavar="NAME", choices=sorted(get_builtin_queries()))
    query.add_argument("data_dir", help="the folder of the standard tables")
    for cmd in (audit, compare, heavy_hitters, distinct, query):
        cmd.add_argument(
            "--output", help="where to publish the result; by default a new folder"
        )
    return parser


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (point_data, audits, training, frequencies, streams, words)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def _percent(text: str) -> float:
    if not 0 < float(text) < 100:
        raise argparse.ArgumentTypeError("must lie between 0 and 100")
    return float(text)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster point files with standard k-means and report how each group is served."""
    _print_and_save_report(
        audit_point_files(spark, *_get_clustering_args(args)),
        _resolve_output_dir(spark, args),
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train standard and fair k-means on point files and compare them."""
    _print_and_save_report(
        compare_on_point_files(spark, *_get_clustering_args(args)),
        _resolve_output_dir(spark, args),
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train fair k-means on point files and save its centres as a model."""
    params = {"k": args.k, "seed": args.seed, "dim": args.dim}
    print(train_on_point_files(spark, args.path, args.model, args.steps, **params).text)


def _label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give every point of some files its nearest centre in a saved model."""
    print(label_point_files(spark, args.path, args.model, args.folder).text)


def _get_clustering_args(args: argparse.Namespace) -> tuple:
    return args.path, args.partitions, args.k, args.steps, args.seed, args.dim


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a synthetic point set on which standard k-means is unfair."""
    path = generate_point_files(
        spark, args.n, args.k, args.seed, args.folder, args.minority_percent
    )
    print(f"Wrote {args.n} points to {path}")


def _heavy_hitters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in at least T items of a stream and score both sketches on its top K."""
    spec = SketchSpec.draw(args.depth, args.width, args.seed, args.prime)
    job = threshold.HeavyHitters(*_get_job_args(spark, args), spec, args.k)
    _run_streaming_job(job, args)
    output_dir = _resolve_output_dir(spark, args)
    _save_and_preview(job.summary(), f"{output_dir}/summary", "feed")
    _save_and_preview(job.listing(), f"{output_dir}/heavy-hitters", "feed", "list_no")


def _distinct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in at least T items of a stream and count the different ones."""
    job = threshold.DistinctSummary(*_get_job_args(spark, args))
    _run_streaming_job(job, args)
    output_dir = _resolve_output_dir(spark, args)
    _save_and_preview(job.batch_sizes(), f"{output_dir}/batches", "feed", "batch_time")
    _save_and_preview(job.summary(), f"{output_dir}/summary", "feed")


def _get_job_args(spark: SparkSession, args: argparse.Namespace) -> tuple:
    item_threshold = args.threshold
    if args.feeds:
        item_threshold = threshold.build_uniform_thresholds(
            spark, args.feeds, item_threshold
        )
    return spark, args.state or new_scratch_path(spark, "stream"), item_threshold


def _run_streaming_job(job: threshold.ThresholdJob, args: argparse.Namespace) -> None:
    job.on_admitted = _announce
    source = args.source
    interval = args.interval
    url = urlparse(args.source)
    read_options = (
        {"maxFilesPerTrigger": args.files_per_batch} if args.files_per_batch else {}
    )
    if url.scheme == "tcp":
        stream = stream_item_socket(job.spark, url.hostname, url.port)
        interval = interval or "0 seconds"
    elif args.format == "parquet":
        stream = stream_parquet(
            job.spark, source, SCHEMAS["stream_lines"], **read_options
        )
    else:
        stream = stream_item_files(job.spark, source, source, **read_options)
    job.run(stream, interval, args.timeout)


def _announce(batch: Row) -> None:
    print(f"{batch.batch_time}: {batch.n} items of {batch.feed}", flush=True)


def _words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report a corpus's number of documents, vocabulary size and mean word length."""
    describe_corpus(spark, args.partitions, args.path).show()


def _load_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load point files into a typed table, and set malformed lines aside."""
    points, quarantine = load_points(spark, args.path, args.folder, args.dim)
    print(f"Loaded {points.count()} points and quarantined {quarantine.count()} lines")


def _load_text(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text files into a table with one document per line."""
    documents = load_documents(spark, args.path, args.folder, args.partitions)
    print(f"Loaded {documents.count()} documents")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on the standard tables."""
    result_df = get_builtin_queries()[args.name](spark, args.data_dir)
    _save_and_preview(result_df, _resolve_output_dir(spark, args))


def _resolve_output_dir(spark: SparkSession, args: argparse.Namespace) -> str:
    return args.output or new_scratch_path(spark, "result")


def _print_and_save_report(report: Report, output_dir: str) -> None:
    print(report.text)
    print(f"Saved the centres to {publish(report.table.coalesce(1), output_dir)}")


def _save_and_preview(df: DataFrame, output_dir: str, *sort_cols: str) -> None:
    path = publish(df.orderBy(*sort_cols) if sort_cols else df, output_dir)
    saved_df = load_table(df.sparkSession, output_dir)
    print(f"Saved {saved_df.count()} rows to {path}")
    (saved_df.orderBy(*sort_cols) if sort_cols else saved_df).show(
        PREVIEW_ROWS, truncate=False
    )
