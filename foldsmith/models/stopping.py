"""Early stopping on validation scores, where higher is better and None counts as no improvement."""

from collections.abc import Sequence


def best_step(scores: Sequence[float | None], patience: int) -> int:
    """Return the index of the best score, stopping after `patience` consecutive steps without improvement."""
    best_idx = 0
    for step, score in enumerate(scores):
        if score is not None and score > scores[best_idx]:
            best_idx = step
        elif step - best_idx >= patience:
            break
    return best_idx


def remaining_patience(scores: Sequence[float | None], patience: int) -> int:
    """Return how many more steps without improvement would trigger early stopping, or 0 if already triggered."""
    return max(best_step(scores, patience) + patience + 1 - len(scores), 0)
