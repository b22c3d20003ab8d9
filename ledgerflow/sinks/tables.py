"""Replacing a result table with a whole aggregate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTarget:
    """Where a batch job writes its result: a JDBC URL, table and login."""

    url: str
    table: str
    user: str
    password: str
    driver: str | None = None

    @classmethod
    def from_settings(cls, url: str | None = None, table: str | None = None,
                      user: str | None = None, password: str | None = None,
                      driver: str | None = None) -> JdbcTarget | None:
        """None when no setting is given; an error for a partial set, raised
        before any data is read."""
        given = {"url": url, "table": table, "user": user, "password": password}
        if not any(given.values()):
            return None
        missing = sorted(k for k, v in given.items() if not v)
        if missing:
            raise ValueError(f"incomplete sink settings, missing: {', '.join(missing)}")
        return cls(url, table, user, password, driver)

    def properties(self) -> dict[str, str]:
        props = {"user": self.user, "password": self.password}
        if self.driver:
            props["driver"] = self.driver
        return props


def overwrite_table(df: DataFrame, target: JdbcTarget | str, max_writers: int | None = None,
                    fmt: str = "parquet") -> None:
    """Replace ``target`` (a JDBC table or a file path) with ``df``.

    ``max_writers`` caps concurrent writer tasks (and database connections)
    with a narrowing ``coalesce``, which adds no shuffle."""
    out = df.coalesce(max_writers) if max_writers else df
    if isinstance(target, JdbcTarget):
        out.write.jdbc(target.url, target.table, mode="overwrite", properties=target.properties())
    else:
        out.write.mode("overwrite").format(fmt).save(target)


def preview(df: DataFrame, rows: int = 15, width: int = 40) -> None:
    """Print the schema tree and the first ``rows`` rows, cells clipped to ``width``."""
    df.printSchema()
    df.show(rows, truncate=width)
