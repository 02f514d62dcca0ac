"""Ingest recurring feeds of delimited files into clean, audited tables with Spark."""

from tapedeck.loans import LOAN_FEED
from tapedeck.operators.silver import clean_view, register_clean_view
from tapedeck.plans.ingest import ingest
from tapedeck.plans.merge import merge_into_gold, upsert_into_gold
from tapedeck.plans.monthly import run_incremental, run_monthly
from tapedeck.plans.runs import Outcome, RunResult
from tapedeck.policy import Gate, LoadPolicy, Memory, OnError
from tapedeck.session import build_session
from tapedeck.sources.landing import LandingFolder
from tapedeck.sources.warehouse import Warehouse
from tapedeck.spec import FeedSpec

__all__ = [
    "LOAN_FEED",
    "FeedSpec",
    "Gate",
    "LandingFolder",
    "LoadPolicy",
    "Memory",
    "OnError",
    "Outcome",
    "RunResult",
    "Warehouse",
    "build_session",
    "clean_view",
    "ingest",
    "merge_into_gold",
    "register_clean_view",
    "run_incremental",
    "run_monthly",
    "upsert_into_gold",
]
