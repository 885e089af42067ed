"""Naive pure-Python reference implementations of the library's distributed algorithms."""

import math
import statistics


def compute_reference_clipping(amounts):
    """Apply iterative 3-sigma clipping on a log scale.

    Return the inlier count, outlier count, and minimum and maximum inlier amounts.
    """
    retained = list(amounts)
    while len(set(retained)) > 1:
        log_amounts = [math.log(amount) for amount in retained]
        mean, threshold = statistics.fmean(log_amounts), 3 * statistics.pstdev(
            log_amounts
        )
        inliers = [
            amount
            for amount, log_amount in zip(retained, log_amounts)
            if abs(log_amount - mean) <= threshold + 1e-12
        ]
        if len(inliers) == len(retained):
            break
        retained = inliers
    return len(retained), len(amounts) - len(retained), min(retained), max(retained)
