"""Trip file ingestion: conversion, idempotent merges, audits, repairs and curated tables."""
