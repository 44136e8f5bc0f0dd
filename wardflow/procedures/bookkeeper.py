"""Close stock accounting periods and store their statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.sets import with_constant_columns
from wardflow.plans.statements import stock_statement
from wardflow.procedures.stockroom import StockRepository
from wardflow.sources.layout import BALANCES, ENTRIES, STATEMENTS


class StockStatementWriter(StockRepository):
    """Maintains `stock_statements`. A period covers all stock activity between two closings."""

    def close_period(self) -> None:
        """Store the open period's statement and carry its closing stock forward.

        Both are committed in one run, so an interruption leaves the period either closed or open.
        The balances of all earlier runs are compacted to one row per medication. Entries and audit
        rows are retained.

        Only the last statement and subsequent entries are read. If there has been no stock activity
        since then, nothing is written, so rerunning a job does not create an empty period.
        """
        self.ledger.recover()
        closing_runs = self.ledger.runs(STATEMENTS)
        if closing_runs and closing_runs[-1] == self.ledger.runs(ENTRIES, BALANCES)[-1]:
            return
        entries = self.ledger.read(ENTRIES).filter(
            F.col("run") > max(closing_runs, default=0)
        )
        balances = self.balances()
        statement = stock_statement(self._opening_stock(), entries, balances)
        period_statement = with_constant_columns(
            statement, period=len(closing_runs) + 1
        )
        self.ledger.post({STATEMENTS: period_statement}, replace={BALANCES: balances})

    def statement(self, period: int | None = None) -> DataFrame:
        """Return the statement for `period` (1-based), or raise `ValueError` if it is not closed.

        Defaults to the latest statement, which is empty before the first closing.
        """
        closing_runs = self.ledger.runs(STATEMENTS)
        if period is not None and not 1 <= period <= len(closing_runs):
            raise ValueError(f"Period {period} has not been closed.")
        run = max(closing_runs[:period], default=0)
        return self.ledger.read(STATEMENTS).filter(F.col("run") == run).drop("run")

    def _opening_stock(self) -> DataFrame:
        if self.ledger.runs(STATEMENTS):
            closing_stock = self.statement().dropna(subset="closing_dosage")
            return closing_stock.withColumnRenamed("closing_dosage", "dosage")
        opening_table = self.ledger.sections[BALANCES].opening
        return (
            self.database.read(opening_table)
            if self.database.has(opening_table)
            else self.stock().limit(0)
        )
