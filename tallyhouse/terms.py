"""Distribution parameters: the cutoff time and reward amounts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from datetime import UTC, datetime
from typing import Any


@dataclass(frozen=True)
class Terms:
    """Parameters that, together with the ledger, determine a distribution.

    Attributes:
        cutoff: only activity strictly before this timestamp counts.
        total_reward: sum of all payouts.
        user_reward: fixed reward for each user of the exchange.
        collectible_reward: fixed reward for holders and redeemers of the collectible token.
        price_floor_coins: minimum hub liquidity, in coins, required to price a token.
    """

    cutoff: datetime = datetime(2020, 9, 1, tzinfo=UTC)
    total_reward: float = 150_000_000
    user_reward: float = 400
    collectible_reward: float = 1000
    price_floor_coins: int = 1

    def __post_init__(self) -> None:
        if self.cutoff.tzinfo is None:
            raise ValueError("the cutoff needs a time zone")

    def as_json(self) -> dict[str, str | float]:
        """Return the terms as a JSON-serializable dict to store alongside the output tables."""
        return asdict(self) | {"cutoff": self.cutoff.astimezone(UTC).isoformat()}

    @classmethod
    def from_json(cls, run_params: Mapping[str, Any]) -> Terms:
        """Parse the terms from a run's saved parameters."""
        values = {field.name: run_params[field.name] for field in fields(cls)}
        return cls(**values | {"cutoff": datetime.fromisoformat(values["cutoff"])})


DEFAULT_TERMS = Terms()
