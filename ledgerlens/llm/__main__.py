"""Run a corpus report: ``python -m ledgerlens.llm REPORT --input TABLES --output FOLDER``."""

from ledgerlens.cli import main
from ledgerlens.llm.queries import REPORTS

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
