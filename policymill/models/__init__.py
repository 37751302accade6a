"""Pricing, lapse, imputation and anomaly models trained on cleaned policy rows."""


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""
