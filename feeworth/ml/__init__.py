"""Training, persistence, scoring and explainability for the commission justification classifiers."""
