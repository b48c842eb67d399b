"""Learned models: latent factors, embeddings, segments and regression weights."""
