"""Canonical vocabularies of the coded columns and their conforming map.

Each canonical value is matched by its lower-case form; aliases map other
spellings to the same value. Anything else conforms to NULL on purpose, so a
new spelling shows up in the data-quality checks instead of being guessed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import norm

# Order statuses.
STATUSES = ("Placed", "Shipped", "Delivered", "Cancelled", "Returned")
STATUS_ALIASES = {"canceled": "Cancelled"}

# Customer cities.
CITIES = ("Ahmedabad", "Bengaluru", "Chennai", "Delhi", "Hyderabad", "Jaipur", "Kolkata", "Mumbai", "Pune", "Surat")
CITY_ALIASES = {"bangalore": "Bengaluru", "bombay": "Mumbai", "madras": "Chennai", "calcutta": "Kolkata"}

# Product categories.
CATEGORIES = ("Beauty", "Books", "Electronics", "Fashion", "Home & Kitchen", "Sports")
CATEGORY_ALIASES = {"home and kitchen": "Home & Kitchen"}

# Payment methods.
METHODS = ("COD", "Credit Card", "Debit Card", "Net Banking", "UPI", "Wallet")
METHOD_ALIASES = {
    "creditcard": "Credit Card",
    "debitcard": "Debit Card",
    "netbanking": "Net Banking",
    "cash on delivery": "COD",
}

# Marketing channels.
CHANNELS = ("Email", "Google Ads", "Influencer", "Meta Ads", "SEO")
CHANNEL_ALIASES: dict[str, str] = {}

# Clickstream event types: the landing page, then the four funnel stages.
FUNNEL_STAGES = ("product_view", "add_to_cart", "checkout", "purchase")
EVENT_TYPES = ("page_view",) + FUNNEL_STAGES

# Bot user agents: any of these, ignoring case, anywhere in the agent text.
BOT_AGENT_PATTERN = "(?i)(bot|crawler|spider|python-requests)"

# E-mail suffix of QA test accounts.
QA_EMAIL_SUFFIX = "@qa.example.com"


def vocabulary(canonical: Sequence[str], aliases: Mapping[str, str] | None = None) -> dict[str, str]:
    """Lookup map from lower-case spelling to canonical value."""
    mapping = {value.lower(): value for value in canonical}
    mapping.update({k.lower(): v for k, v in (aliases or {}).items()})
    return mapping


STATUS_MAP = vocabulary(STATUSES, STATUS_ALIASES)
CITY_MAP = vocabulary(CITIES, CITY_ALIASES)
CATEGORY_MAP = vocabulary(CATEGORIES, CATEGORY_ALIASES)
METHOD_MAP = vocabulary(METHODS, METHOD_ALIASES)
CHANNEL_MAP = vocabulary(CHANNELS, CHANNEL_ALIASES)


def conform(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Canonical spelling of ``norm(c)``; unmapped values give NULL.

    The map is a literal, so Catalyst folds it into the projection and the
    lookup runs inside whole-stage code generation.
    """
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(lookup, norm(c))
