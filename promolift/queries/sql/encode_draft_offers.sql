-- uses: offer_vocabulary
SELECT id, kind, term,
       (if(kind = 'channel', list_contains(channels, term), contains(offer_type, term)) IS TRUE)::INT AS flag
FROM draft_offers, offer_vocabulary
