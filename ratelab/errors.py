"""Errors raised by gates and loads."""


class DataQualityError(RuntimeError):
    """A gate found rows that break a rule; nothing was written by the failing step.

    ``dataset`` names the table or batch, ``failures`` maps each failed rule (or
    series) to its failing count so the caller sees where the load broke.
    """

    def __init__(self, dataset: str, failures: dict):
        self.dataset = dataset
        self.failures = dict(failures)
        detail = ", ".join(f"{k}={v}" for k, v in self.failures.items())
        super().__init__(f"data-quality gate failed for {dataset}: {detail}")
