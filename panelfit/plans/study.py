"""The rule set of the standing category study.

Scheduled jobs in :mod:`panelfit.plans` run with these rules unless a caller
passes others.  They select six categories, require products with more than
500 dollars and 50 units over a run of at least 8 weeks, keep brands with more
than 1000 dollars in weeks 105..156 whose first name there is not a private
label, and merge crackers and cookies into one sweet-biscuits category.
"""

from __future__ import annotations

from dataclasses import replace

from panelfit.schemas import Rules

# Categories of the study, as stored in the product table.
STUDY_CATEGORIES = ("SALTY SNACKS", "YOGURT", "COOKIES", "CRACKERS", "TEA", "GROUND COFFEE")

# Ordered regrouping: crackers join cookies, then cookies become sweet biscuits.
STUDY_REGROUP = (("CRACKERS", "COOKIES"), ("COOKIES", "SWEET BISCUITS"))

STUDY_RULES = Rules(
    categories=STUDY_CATEGORIES,
    eval_period_start=105,
    eval_period_end=156,
    category_regroup=STUDY_REGROUP,
    min_obs_dollars=0,
    min_obs_units=0,
    min_acv=0,
    min_upc_dollars=500,
    min_upc_units=50,
    min_periods=8,
    min_brand_dollars_in_period=1000,
    excluded_brands=("PRIVATE LABEL",),
)

#: The same eligibility rules over every named category, none of them merged.
ALL_CATEGORY_RULES = replace(STUDY_RULES, categories=None, category_regroup=())

#: Chains per fit and the first attempt's seed.
N_CHAINS = 8
FIRST_SEED = 561
#: Attempts a fit gets before it is reported incomplete.
MAX_ATTEMPTS = 3
#: Credible interval of the summaries.
LOW_Q, HIGH_Q = 0.1, 0.9
