"""Training, persistence, scoring and evaluation of tree ensembles."""
