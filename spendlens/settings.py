"""Business settings shared by every job.

Everything that is specific to one card issuer or one market lives here, so
that the jobs themselves stay generic DataFrame code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Card products by the first four digits of the masked card number.
DEFAULT_CARD_PREFIXES: Mapping[str, tuple[str, ...]] = MappingProxyType({
    "Debit": ("4571", "5190", "5203"),
    "Credit": ("4980", "5411", "5530", "4402"),
    "Prepaid": ("5299", "4090"),
})

# Greek dashboard labels of hyper-categories (English name -> Greek label).
DEFAULT_HYPER_CATEGORY_TRANSLATIONS: Mapping[str, str] = MappingProxyType({
    "Automotive & Fuel Products": "Αυτοκίνητο & Καύσιμα",
    "Education": "Εκπαίδευση",
    "Fashion, Cosmetics & Jewelry": "Ένδυση, Ομορφιά & Κόσμημα",
    "Electronics & Household Appliances": "Ηλεκτρονικά & Οικιακές Συσκευές",
    "Pets": "Κατοικίδια",
    "Toys": "Παιχνίδια",
    "Wellness & Personal Care": "Προσωπική Φροντίδα",
    "Home & Garden": "Σπίτι & Κήπος",
    "Travel & Transportation": "Ταξίδι & Μεταφορικά Μέσα",
    "Telecommunication": "Τηλεπικοινωνίες",
    "Tourism": "Τουρισμός",
    "Food & Drinks": "Τρόφιμα, Ποτά & Supermarket",
    "Restaurants, Bars, Fast Food & Coffee": "Υπηρεσίες Εστίασης",
    "Health & Medical Care": "Υπηρεσίες Υγείας",
    "Entertainment & Hobbies": "Ψυχαγωγία & Hobbies",
})


@dataclass(frozen=True)
class Settings:
    """Market and programme parameters of the pipeline."""

    # ISO-3 country code that counts as domestic.
    domestic_country: str = "GRC"
    # Name of the loyalty programme in memberships and store platforms.
    loyalty_programme: str = "LOYALTY"
    card_prefixes: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: DEFAULT_CARD_PREFIXES)
    # Demo/alias prefix removed from store names before matching them to retailers.
    alias_prefix: str = "DEMO-"
    hyper_category_translations: Mapping[str, str] = field(
        default_factory=lambda: DEFAULT_HYPER_CATEGORY_TRANSLATIONS)
    # Prefix of a regional-unit id in the dashboard location tree.
    regional_unit_prefix: str = "ΠΕ "
    # Label used when a customer has no shopping interest.
    no_interest_label: str = "other_category"
    # Lookbacks, both ends included: 12 -> 13 monthly partitions.
    interest_lookback_months: int = 12
    spend_lookback_months: int = 12
    channel_lookback_months: int = 6
    activity_lookback_months: int = 6
    prospect_lookback_months: int = 12
    # Labelling thresholds.
    high_spender_percent_rank: float = 0.8
    dominant_channel_share: float = 66.66
    # Competitor selection.
    competitor_top_k: int = 10
    competitor_rank_band: int = 5
    # Largest lookup (rows) that a join may broadcast without a shuffle.
    broadcast_row_limit: int = 2_000_000
    # Largest stored table (bytes) whose rows bound a lookup that is broadcast unseen.
    broadcast_byte_limit: int = 64 << 20


DEFAULT_SETTINGS = Settings()
