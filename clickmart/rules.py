"""Business constants that decide channels and purchases.

The defaults are those of the online-school data the reports were written for.
Pass another ``Rules`` to any operator that takes one to reuse the reports for
another business.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # utm_medium value of unpaid traffic; any other non-null medium is paid.
    organic_medium: str = "organic"
    # utm_source values of the two ad platforms; every other non-null source
    # counts as organic traffic in the spend/organic study.
    ad_sources: tuple[str, ...] = ("yandex", "vk")
    # CRM closing reason of a won deal ("successful sale").
    success_reason: str = "Успешная продажа"
    # CRM status id of a won deal.
    purchase_status: int = 142
    # Course formats reported as columns, in output order.
    learning_formats: tuple[str, ...] = ("group", "base", "premium", "bootcamp")


DEFAULT_RULES = Rules()
