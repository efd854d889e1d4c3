"""Detect licence notices in documents: ``rules`` defines signatures and ``scan`` applies them."""
