"""Models trained on the corpus: name classification, latent factors and theme clustering."""
