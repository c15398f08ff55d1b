"""The status file that reports a run's outcome to the scheduler."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tillproof.filesystem import write_file

logger = logging.getLogger(__name__)


@dataclass
class RunStatus:
    """The outcome of a run. ``severity`` is ``success`` or ``error``."""

    severity: str = "success"
    message: str = "Finished."


@contextmanager
def recorded_run(spark: SparkSession, output_dir: str) -> Iterator[RunStatus]:
    """Write ``status.json`` when the context exits. Exceptions are recorded and re-raised."""
    status = RunStatus()
    try:
        yield status
    except BaseException as error:
        status = RunStatus("error", str(error) or type(error).__name__)
        raise
    finally:
        logger.log(
            logging.INFO if status.severity == "success" else logging.ERROR,
            status.message,
        )
        write_file(
            spark, f"{output_dir}/status.json", json.dumps(asdict(status)) + "\n"
        )
