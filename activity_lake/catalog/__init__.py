"""The external catalog table over the store."""
