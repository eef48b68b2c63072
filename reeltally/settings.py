"""Job parameters and their validation."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Spark redacts settings with "secret" in their name from its logs and config listings.
CREDENTIAL_SETTING = "spark.reeltally.lookup.secret"

# One lookup for the estimated release year, plus at most one fallback to the previous year.
REQUESTS_PER_MOVIE = 2


@dataclass(frozen=True)
class Quota:
    """Upper bounds allowed by the service's subscription plan. Increase these for a higher tier."""

    batch_size: int = 100
    daily_budget: int = 1000
    run_budget: int = 900


@dataclass(frozen=True)
class Limits:
    """Limits on movies per batch, requests per UTC day and requests per run."""

    batch_size: int = 50
    daily_budget: int = 900
    run_budget: int = 900
    quota: Quota = Quota()

    def __post_init__(self) -> None:
        for name, min_value in (
            ("batch_size", 1),
            ("daily_budget", REQUESTS_PER_MOVIE),
            ("run_budget", REQUESTS_PER_MOVIE),
        ):
            value = getattr(self, name)
            max_value = getattr(self.quota, name)
            if not min_value <= value <= max_value:
                raise ValueError(
                    f"{name} must be from {min_value} to {max_value}, not {value}"
                )


DEFAULT_LIMITS = Limits()


def validate_run_id(run_id: str) -> str:
    """Validate that ``run_id`` is safe to use in table, batch and folder names, and return it."""
    if not re.fullmatch(r"\w{1,60}", run_id, re.ASCII):
        raise ValueError(
            f"A run id has 1 to 60 letters, digits or underscores, unlike {run_id!r}"
        )
    return run_id


def validate_credential(credential: str | None) -> str:
    """Return ``credential``, rejecting empty values because they cannot be redacted."""
    if not credential:
        raise ValueError(f"The lookup credential is empty; set {CREDENTIAL_SETTING}")
    return credential


def get_session_credential(spark: SparkSession, default: str | None = None) -> str:
    """Return the metadata service credential from the session config."""
    return validate_credential(spark.conf.get(CREDENTIAL_SETTING, default))
