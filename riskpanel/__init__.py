"""Credit-default scoring on Spark: statement feature engineering, boosted trees, ranking metrics and blending."""

from riskpanel.spec import CARD_STATEMENTS, PanelSpec

__all__ = ["CARD_STATEMENTS", "PanelSpec"]
