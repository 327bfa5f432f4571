"""Click prediction on Spark: from impression logs to trained, evaluated sparse logistic models."""

from clickloom.settings import (
    STANDARD_SETTINGS,
    Exclusion,
    SampleRules,
    Settings,
    Sharding,
    Training,
)

__all__ = [
    "STANDARD_SETTINGS",
    "Exclusion",
    "SampleRules",
    "Settings",
    "Sharding",
    "Training",
]
