"""Text models: training and scoring the review sentiment classifier."""

__all__ = []
