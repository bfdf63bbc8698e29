"""SQL partition expressions, which determine the partitions that an update reads and rewrites."""

from dataclasses import dataclass

PERIODS = ("day", "week", "month", "quarter", "year")


def build_period_partition_expr(date_column: str, period: str) -> str:
    """Build a partition expression that truncates a date column to one of the PERIODS."""
    return date_column if period == "day" else f"trunc({date_column}, '{period}')"


def get_partition_period(partition: str) -> str:
    """Extract the period from a `Layout.by_period_and_range` partition value.

    The result matches the partition value produced by `build_period_partition_expr`.
    """
    return partition.partition("_")[0]


@dataclass(frozen=True)
class Layout:
    """Partitioning for new sale line tables: by sale `period` and by ranges of ticket numbers or other keys.

    Ticket numbers are sequential, so range partitioning bounds partition size as the retail chain grows
    and separates old undated lines from new ones. Ranges are assigned round-robin to `buckets`, which
    bounds the partition count regardless of the ticket numbers received.
    """

    period: str = "month"
    keys_per_range: int = 20_000_000
    buckets: int = 32_768

    def __post_init__(self):
        if self.period not in PERIODS or min(self.keys_per_range, self.buckets) < 1:
            raise ValueError(
                f"The period must be one of {PERIODS}, and the numbers positive: {self}"
            )

    def by_range(self, key_column: str) -> str:
        """Build a partition expression that buckets an integer column by range."""
        return (
            f"pmod(coalesce({key_column}, 0) DIV {self.keys_per_range}, {self.buckets})"
        )

    def by_period_and_range(self, date_column: str, key_column: str) -> str:
        """Build a partition expression that combines a date column's period with an integer column's range."""
        return f"concat({build_period_partition_expr(date_column, self.period)}, '_', {self.by_range(key_column)})"
