-- uses: collectible_holders collectible_redeemers
SELECT address FROM collectible_holders FULL JOIN collectible_redeemers USING (address)
