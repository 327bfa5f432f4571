"""Query plan utilities that keep jobs parallel and resilient to data skew and executor loss."""
