"""Configuration for sample generation and model training."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np


@dataclass(frozen=True)
class Exclusion:
    """Feature keys to exclude from samples: those matching one of the prefixes and, if any are given,
    also one of the suffixes. Matching is case- and whitespace-sensitive."""

    prefixes: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = ()


@dataclass(frozen=True)
class SampleRules:
    """Rules for converting a logged impression into a labelled sample.

    Light and deep actions are both labelled positive; only deep actions are oversampled during replication.
    """

    # Key families, action codes and hash parameters of the log. Saved models depend on these values.
    item_exclusion: Exclusion = Exclusion(prefixes=("CITY#",), suffixes=("CTR", "CVR"))
    user_exclusion: Exclusion = Exclusion(prefixes=("PRICE#", "SHORT#", "LONG#"))
    light_actions: tuple[str, ...] = ("2", "21")
    deep_actions: tuple[str, ...] = ("3", "7", "18")
    position_prefix: str = "POS#"
    position_seed: int = 12345
    position_buckets: int = 1_000_000_000

    with_position: bool = True


@dataclass(frozen=True)
class Settings:
    """Hyperparameters of FTRL-Proximal (McMahan et al., "Ad Click Prediction", KDD 2013).

    ``alpha`` and ``beta`` scale and smooth the learning rate, ``lambda1`` is the L1 threshold and
    ``lambda2`` the L2 penalty; all four are rounded to single precision, like the weights.
    ``reconcile`` realigns each gradient sum with its weight after the shards are averaged, and
    ``epochs`` is the number of passes over each batch.
    """

    alpha: float = 1.0
    beta: float = 1.0
    lambda1: float = 1.0
    lambda2: float = 1.0
    has_bias: bool = True
    reconcile: bool = False
    epochs: int = 1

    def __post_init__(self) -> None:
        for name in ("alpha", "beta", "lambda1", "lambda2"):
            value = float(np.float32(getattr(self, name)))
            if not 0 <= value < math.inf:
                raise ValueError(f"{name} must be finite and not negative, not {value}")
            object.__setattr__(self, name, value)
        if self.alpha == 0:
            raise ValueError("alpha must be positive")
        if self.epochs < 1:
            raise ValueError(f"epochs must be at least 1, not {self.epochs}")


@dataclass(frozen=True)
class Sharding:
    """Configuration for splitting a batch into training shards.

    Shard states are averaged, so the shard count affects the model. It is therefore derived from
    the batch size (or fixed by ``shards``) and never depends on the cluster.

    With a ``seed``, shard assignment is random and samples are reshuffled every epoch. With ``None``,
    the shard is ``line_id`` modulo the shard count and samples are processed in ascending ``line_id`` order.
    """

    seed: int | None = 0
    samples_per_shard: int = 10_000
    min_shards: int = 4
    shards: int | None = None

    def __post_init__(self) -> None:
        if min(self.samples_per_shard, self.min_shards) < 1 or (
            self.shards is not None and self.shards < 1
        ):
            raise ValueError(f"shard sizes and counts must be at least 1: {self}")

    def count(self, num_samples: int) -> int:
        """Return the number of shards for a batch of ``num_samples`` samples."""
        return self.shards or max(
            self.min_shards, math.ceil(num_samples / self.samples_per_shard)
        )


DEFAULT_RULES = SampleRules()
STANDARD_SETTINGS = Settings(alpha=0.15)
SHUFFLED_SHARDING = Sharding()
SEQUENTIAL_SHARDING = Sharding(seed=None)


@dataclass(frozen=True)
class Training:
    """All options that determine the model a training job produces from its input.

    Features in ``blocked_slots`` are excluded from training, but not from evaluation. Files are processed
    in batches limited by ``files_per_batch`` and ``max_batch_bytes``; ``None`` disables a limit.
    """

    settings: Settings = STANDARD_SETTINGS
    sharding: Sharding = SHUFFLED_SHARDING
    blocked_slots: frozenset[int] = frozenset()
    files_per_batch: int | None = 1
    max_batch_bytes: float | None = None

    def describe(self) -> dict[str, object]:
        """Return the options as a JSON-serializable dict to store alongside the job's output."""
        return asdict(self) | {"blocked_slots": sorted(self.blocked_slots)}


DEFAULT_TRAINING = Training()
