"""Row-by-row reference implementation of the rank metrics, in exact arithmetic, for validating the distributed version."""

from fractions import Fraction


def compute_reference_metrics(targets):
    """Return the capture rate and Gini coefficient for targets sorted by descending risk."""
    total_weight = sum(1 if y else 20 for y in targets)
    total_positives = sum(targets)

    def compute_capture_and_area(ranked_targets):
        cum_weight = cum_positives = captured = area = 0
        for y in ranked_targets:
            cum_weight = cum_weight + (1 if y else 20)
            cum_positives = cum_positives + y
            captured += y and cum_weight <= total_weight // 25
            area += (1 if y else 20) * (
                cum_positives * total_weight - cum_weight * total_positives
            )
        return captured, area

    if total_positives in (0, len(targets)):
        return None, None
    (captured, area), (_, ideal_area) = compute_capture_and_area(
        targets
    ), compute_capture_and_area(sorted(targets, reverse=True))
    return captured / total_positives, float(Fraction(area, ideal_area))
