"""Lazy DataFrame operators over the sales model."""
