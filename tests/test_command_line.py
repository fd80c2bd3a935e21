"""Tests for running jobs through the command-line interface."""

from dataclasses import replace

import pytest

from riskpanel.cli import main


@pytest.mark.parametrize(
    ("recipes", "complaint"),
    [("numeric", "model_a"), ("numeric numeric", "of its own")],
)
def test_run_rejects_unblendable_recipes_before_training(
    spark, tmp_path, recipes, complaint
):
    with pytest.raises(ValueError, match=complaint):
        main(
            f"run --train a --test b --labels c --template d --output {tmp_path} --recipes {recipes}".split()
        )
    assert not list(tmp_path.iterdir())
