"""Six pre-registered hypotheses about lateness, losses and breakdowns, and the analyses that test them.

The data is observational: every estimate is an adjusted association, not a causal effect.
"""
