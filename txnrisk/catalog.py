"""Discover the built-in jobs: public functions whose only required parameters are `spark` and `data_dir`."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "archive models monitoring network patterns reports review sources streaming tracing tuning".split()


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    packages = [import_module(f"txnrisk.{name}") for name in _PACKAGES]
    module_infos = (
        info
        for package in packages
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    modules = [import_module(info.name) for info in module_infos]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object, module: object) -> bool:
    if (
        not inspect.isfunction(member)
        or inspect.getmodule(member) is not module
        or member.__name__.startswith("_")
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
