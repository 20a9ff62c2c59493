"""Elastic net models fitted from distributed moments, and the multi-stage forecasters built from them."""
