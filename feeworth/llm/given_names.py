"""Gazetteer that lets the span model detect person names without a title or other context cue."""

# Common given names in several languages, excluding those that are also ordinary words, such as Mark or May.
GIVEN_NAMES = frozenset(
    """Aaron Adam Ahmed Aisha Alan Albert Alejandro Alexander Ali Alice Amanda Amit Amy Ana Andrea Andreas Andrew
    Angela Anil Anna Anne Anthony Antoine Antonio Arjun Ashley Barbara Benjamin Betty Brian Camille Carlos Carmen
    Carol Catherine Charles Charlotte Christine Christopher Claire Claudia Cynthia Daniel David Deborah Dennis Diana
    Diego Dmitri Donald Donna Dorothy Edward Elena Elizabeth Emily Emma Eric Fatima Felix Fernando Francesca
    Francisco Gabriel Gary George Giovanni Giulia Gregory Hannah Hans Hassan Helen Henry Hiroshi Ibrahim Ingrid
    Isabel Isabelle Ivan Jacob Jacques James Jane Janet Jason Javier Jean Jeffrey Jennifer Jessica John Jonathan
    Jorge José Joseph Joshua Juan Julia Julie Jürgen Justin Karen Karl Katherine Kathleen Kenji Kenneth Kevin
    Kimberly Klaus Larry Laura Linda Lisa Louis Lucas Lucía Luis Lukas Manuel Marco Margaret Maria María Marie
    Martha Martin Mary Matthew Mehmet Melissa Michael Michel Michelle Miguel Mohammed Monika Nancy Natalia Nathalie
    Nicholas Nicolas Nicole Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre
    Priya Rachel Rahul Rajesh Raymond Rebecca Richard Robert Ronald Ruth Ryan Sabine Samantha Samuel Sandra Sanjay
    Sara Sarah Scott Sergei Sharon Sofia Sophie Stefan Stephanie Stephen Steven Susan Thomas Timothy Ursula
    William Wolfgang Yuki Yusuf""".split()
)
