"""CLI option definitions and their conversion to command arguments."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from tonewatch.model.settings import TRAINERS, ModelSettings
from tonewatch.plans import catalog
from tonewatch.sources import tables
from tonewatch.sources.model_store import ModelStore
from tonewatch.sources.run_log import RunLog
from tonewatch.streaming.runner import StreamRunConfig


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Parameters that map to a single option of the same name. Those with a default are optional.
_SIMPLE_OPTIONS = {
    "data": {"help": "labelled comments"},
    "data_format": {"choices": ("parquet", "csv"), "help": "the format of --data"},
    "csv": {"help": "a file or folder of CSV with the header Content,Label"},
    "requests": {"help": "Parquet files of scoring requests"},
    "verdicts": {"help": "Parquet files of moderators' verdicts"},
    "examples": {"help": "the output folder of merge-verdicts or stream-verdicts"},
    "source": {"help": "the folder in which new files arrive"},
    "output": {"help": "the folder for the results"},
    "pipeline": {"help": "the folder of an MLlib PipelineModel"},
    "data_dir": {"help": "a folder with the input tables as <name>.parquet"},
    "name": {
        "choices": catalog.get_all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "text": {"action": "append", "help": "a comment to classify; may be repeated"},
    "experiment": {"help": "the experiment to log the run under"},
    "clock": {
        "type": instant,
        "help": "the time to act at, in ISO 8601 (default: now)",
    },
    "test_end": {
        "type": int,
        "help": "the position in each class at which the test set ends",
    },
    "train_end": {
        "type": int,
        "help": "the position in each class at which train_1 ends",
    },
    "folds": {"type": int, "help": "the number of folds"},
    "min_toxic": {
        "type": int,
        "help": "the least number of toxic requests that blocks a user",
    },
    "min_share": {
        "type": float,
        "help": "the least share of toxic requests that blocks a user",
    },
    "hours": {
        "type": float,
        "help": "the time within which the toxic requests must fall",
    },
}

# Parameters whose values are objects built from one or more options.
_COMPOSITE_OPTIONS = {
    "models": {"--model": {"required": True, "help": "the folder of the model store"}},
    "runs": {"--run-log": {"required": True, "help": "the folder of the run log"}},
    "settings": {
        "--num-features": {"type": int, "default": ModelSettings.num_features},
        "--num-trees": {"type": int, "default": ModelSettings.num_trees},
        "--max-depth": {"type": int, "default": ModelSettings.max_depth},
        "--seed": {"type": int, "default": ModelSettings.seed},
        "--trainer": {"choices": TRAINERS, "default": ModelSettings.trainer},
        "--stop-words": {
            "nargs": "*",
            "help": "words to ignore (default: Spark's English list)",
        },
    },
    "run": {
        "--output": {"required": True, "help": "the folder for the stream's tables"},
        "--checkpoint": {
            "required": True,
            "help": "the folder for the stream's progress",
        },
        "--interval": {
            "help": "such as '5 seconds'; without it, stop when nothing is left to do"
        },
    },
}


def _get_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def add_command_options(parser: ArgumentParser, command: Callable) -> None:
    """Add the CLI options that correspond to the parameters of ``command``."""
    for parameter in _get_parameters(command):
        if parameter.name in _COMPOSITE_OPTIONS:
            flags = _COMPOSITE_OPTIONS[parameter.name]
        else:
            is_required = parameter.default is parameter.empty
            extra_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            flags = {
                "--" + parameter.name.replace("_", "-"): _SIMPLE_OPTIONS[parameter.name]
                | extra_kwargs
            }
        for flag, kwargs in flags.items():
            parser.add_argument(flag, **kwargs)


def _build_model_settings(args: Namespace) -> ModelSettings:
    words = tables.english_stop_words() if args.stop_words is None else args.stop_words
    return ModelSettings(
        stop_words=tuple(sorted({word.lower() for word in words})),
        num_features=args.num_features,
        num_trees=args.num_trees,
        max_depth=args.max_depth,
        seed=args.seed,
        trainer=args.trainer,
    )


def resolve_arguments(
    spark: SparkSession, command: Callable, args: Namespace
) -> dict[str, Any]:
    """Build the keyword arguments for ``command`` from the parsed options."""
    builders = {
        "models": lambda: ModelStore(spark, args.model),
        "runs": lambda: RunLog(spark, args.run_log),
        "settings": lambda: _build_model_settings(args),
        "run": lambda: StreamRunConfig(args.output, args.checkpoint, args.interval),
    }
    names = [parameter.name for parameter in _get_parameters(command)]
    return {
        name: builders[name]() if name in builders else getattr(args, name)
        for name in names
    }
