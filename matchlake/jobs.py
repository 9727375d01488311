"""Job discovery for the command-line interface."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from matchlake import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function that takes ``(spark, data_dir)`` first and is annotated to return a DataFrame.
    """
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return dict(
        job for module in modules for job in inspect.getmembers(module, _is_job)
    )


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
